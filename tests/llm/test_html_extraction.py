"""Tests for removing site templates and boilerplate while preserving the article text.

All pages are synthetic.
"""

import re
from collections import Counter, defaultdict
from html import unescape
from itertools import chain
from urllib.parse import urlsplit

import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockwright.llm.html_extraction import (
    extract_host,
    extract_main_text,
    compute_outline,
    detect_site_templates,
    with_main_text,
)
from stockwright.llm.html_tree import Page
from stockwright.llm.queries import page_texts
from tests.llm.samples import (
    assert_columns_preserved,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import (
    assert_expression_cases,
    assert_rows_equal,
    create_df,
    settings,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


@pytest.mark.parametrize(
    "html, text",
    [
        ("<p> a\n\t<B>b</B>c <i> d</i></p><P>e<br>f", "a bc d\ne\nf"),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2 &nope;",
            "<p> &amp; ééé 1 < 2 &nope;",
        ),
        (
            '<title>t</title><script>"</p><p>"</script><style>p{}</style>a<!-- <p>x -->b',
            "ab",
        ),
        ("<p title='a>b'>kept</p><script>never closed <p>x", "kept"),
        (
            "<header>h</header><nav>n</nav><p>kept<aside>s</aside><form>f</form><footer>f",
            "kept",
        ),
        (
            '<div class="cookieNotice">c</div><ol id=comments><li>c</ol><p class="read">kept',
            "kept",
        ),
        ('<p hidden>h<p style="display: none">h<p role="navigation">n<p>kept', "kept"),
        (
            "out<main>near<article><header><h1>Title</h1></header>kept</article></main>",
            "Title\nkept",
        ),
        (
            '<div class="has-sidebar"><p>kept</p><aside><article>teaser</article></aside>',
            "kept",
        ),
        ("<form>f<main>kept</main></form>", "kept"),
        (
            "<ul><li class=ad>x<li>a<li>b</ul></div></p><table><tr><td>c<td>d<tr><td>e",
            "a\nb\nc\nd\ne",
        ),
        ("<article></article><p>outside", ""),
        ("<svg/>a<svg><text>x</text></svg>", "a"),
        ('<article class="post comments-open"><p>Body</p></article>', "Body"),
        (
            '<div class="content-sidebar-wrap"><article><p>Body</p></article></div>',
            "Body",
        ),
        (
            '<div class="content-sidebar-wrap"><p>Body</p><div class=sidebar>More</div></div>',
            "Body",
        ),
        (
            '<div class="sidebar"><article class="post sponsored"><p>Body</article></div>',
            "Body",
        ),
        ('<form id="aspnetForm"><article><p>Body</p></article></form>', "Body"),
        ('<h1>T</h1><form id="aspnetForm"><p>Body</p></form>', "T\nBody"),
        (
            '<main><h1>T</h1><p>Body</p></main><div class="more"><article>Teaser</article></div>',
            "T\nBody",
        ),
        (
            '<article><p>A longer start<section id="related-work">a</section>'
            '<section id="market-share">b</section><div class="share-buttons">c</div></article>',
            "A longer start\na\nb",
        ),
        (
            '<article><p>Body <span class="ad">BUY</span><span hidden>x</span></p></article>',
            "Body",
        ),
        (
            "<p>a <i class=ad><i>x</i>y</i> <button>z</button>b<p>c <b hidden>x<p>d",
            "a b\nc\nd",
        ),
        ('<pre>x = 1 <span class="comment"># one</span></pre>', "x = 1 # one"),
        ('<div id="header">Site</div><div><p>Body</p></div>', "Body"),
        (
            '<div class=post><div class="post-header"><h1>T</h1></div><div>Body</div>',
            "T\nBody",
        ),
        (
            "<article><p>Body</p><article><p>A much longer comment</p></article></article>",
            "Body",
        ),
        ("<article><article><p>Body</p></article></article>", "Body"),
        (
            "<div><p>Body</p></div><div id=comments><article>A longer comment</article></div>",
            "Body",
        ),
        (
            "<main><h1>Blog</h1><article>One</article><article>Two</article></main>",
            "One\nTwo",
        ),
        (
            "<div><a href=/>Home</a> <a href=/a>About</a></div><div><p>Body</p></div>",
            "Body",
        ),
        ("<div class=ad>Nothing but an advert</div>", ""),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_main_text(Page(html))[0] == text


HTML_FRAGMENTS = "< > </ <p> </p> <li <div> </div> <!-- --> = ' x & <script <main> <article> <form>".split()


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = extract_main_text(Page(" ".join(fragments))).text
    assert all(line and line == line.strip() for line in text.splitlines())


def test_extracts_host_from_url(spark):
    cases = {
        ("https://User:pw@WWW.Example.org:8080/a?b=//c",): "www.example.org",
        ("//example.org?x",): "example.org",
        ("no address",): None,
        (None,): None,
    }
    assert_expression_cases(spark, "url string", extract_host("url"), cases)


def make_page_without_semantic_markup(body, visitor_id=0):
    """Build a page whose markup does not distinguish the site template from the content."""
    header = f'<div id="v{visitor_id}"><p>Home</p><p>Shop</p></div>'
    return f"{header}<div><p>{body}</p><p>Our motto</p></div>"


@pytest.mark.parametrize("broadcast_hosts", [0, 1, 9])
def test_removes_only_blocks_repeated_on_same_host(spark, monkeypatch, broadcast_hosts):
    monkeypatch.setattr(
        "stockwright.llm.html_extraction.MAX_BROADCAST_HOSTS", broadcast_hosts
    )
    cases = [
        (
            f"http://a.example/{n}",
            make_page_without_semantic_markup(generate_text(9, n), n),
            generate_text(9, n),
        )
        for n in range(3)
    ]
    format_full_text = "Home\nShop\n{}\nOur motto".format
    cases += [
        (
            f"http://few.example/{n}",
            make_page_without_semantic_markup(n),
            format_full_text(n),
        )
        for n in range(2)
    ]
    cases += [
        (
            f"http://mirror.example/{n}",
            make_page_without_semantic_markup("x", n),
            format_full_text("x"),
        )
        for n in range(9)
    ]
    cases += [
        (None, make_page_without_semantic_markup(n), format_full_text(n))
        for n in range(4)
    ]
    for n in range(10):
        expected_blocks = [generate_text(9, n), "A common quotation"][: 1 + n % 2]
        article = "".join(
            f"<p>{block}</p>" for block in [*expected_blocks, "Thanks for reading"]
        )
        cases.append(
            (
                f"http://blog.example/{n}",
                f"<article>{article}</article>",
                "\n".join(expected_blocks),
            )
        )
    pages_df = create_df(
        spark, PAGES_SCHEMA, [(n, url, html) for n, (url, html, _) in enumerate(cases)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        templates_df = detect_site_templates(pages_df)
        result_df = with_main_text(pages_df, templates_df).select("page_id", "text")
        assert_rows_equal(
            result_df, [(n, text) for n, (_, _, text) in enumerate(cases)]
        )

    new_pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(0, "https://A.example/new", make_page_without_semantic_markup("fresh"))],
    )
    assert_rows_equal(
        with_main_text(new_pages_df, templates_df).select("text", "n_template_blocks"),
        [("fresh", 3)],
    )


def make_page_with_varying_boilerplate(page_id, body_words, comment_words):
    """Return a page's HTML and its article text.

    No tag or class identifies the boilerplate, and no text block repeats.
    """
    title, *body = (
        generate_text(size, (page_id, size)) for size in (3, body_words, body_words + 1)
    )
    menu = "".join(
        f"<li>{word}</li>"
        for word in generate_text(2 + page_id % 3, (page_id, "menu")).split()
    )
    html = (
        f"<div class=x1><ul>{menu}</ul></div><div><div class=k>{generate_text(5, (page_id, 'ad'))}</div>"
        f"<div class=q><h2>{title}</h2><p>{body[0]}</p><p>{body[1]}</p></div>"
        f"<div class=z><p>{generate_text(comment_words, (page_id, 'comment'))}</p></div></div>"
    )
    return html, "\n".join([title, *body])


@pytest.mark.parametrize("trust_markup", [False, True])
def test_structure_frequency_removes_unmarked_boilerplate_with_varying_text(
    spark, trust_markup
):
    sizes = [(30, 8)] * 10 + [(4, 200), (1, 4)]
    cases = [
        make_page_with_varying_boilerplate(page_id, *size)
        for page_id, size in enumerate(sizes)
    ]
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, "//a.example", html) for n, (html, _) in enumerate(cases)],
    )
    result_df = with_main_text(pages_df, trust_markup=trust_markup).select(
        "text", "n_marked_blocks"
    )
    assert_rows_equal(result_df, [(text, 0) for _, text in cases])


def test_templates_match_python_reference(spark, sample_dir):
    pages_by_host = defaultdict(dict)
    for url, html in read_stored_rows(sample_dir, "pages", "url", "html"):
        content_key, *hashes = compute_outline(Page(html))
        pages = pages_by_host[urlsplit(url).hostname]
        pages[content_key] = min(hashes, pages.get(content_key, hashes))
    expected = defaultdict(dict)
    for host, pages in pages_by_host.items():
        candidate_counts, exempt_counts = (
            Counter(chain(*hash_lists)) for hash_lists in zip(*pages.values())
        )
        for block_hash, count in candidate_counts.items():
            if count >= max(
                3, 0.01 * len(pages), 0.7 * (count + exempt_counts[block_hash])
            ):
                article_thresholds_met = count >= 0.25 * len(pages), count >= max(
                    8, 0.7 * len(pages)
                )
                expected[host][block_hash] = 1 + sum(article_thresholds_met)
    templates_df = detect_site_templates(
        spark.read.parquet(f"{sample_dir}/pages.parquet")
    )
    assert len(expected) > 20 and dict(templates_df.collect()) == expected


def test_edge_case_rows(spark):
    long_text = generate_text(100_000, "long")
    url = "http://a.example/"
    rows = [
        (1, url, None),
        (2, url, ""),
        (None, None, "𝄞"),
        (3, url, "<p>x"),
        (3, url, "<p>x"),
    ]
    rows.append((4, url, "<div>" * 20_000 + long_text))
    pages_df = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows).selectExpr("*", "0 AS text", "0 AS host")
    )
    result_rows = with_main_text(pages_df).collect()
    assert_rows_equal(
        [(row.page_id, row.text, row.n_chars) for row in result_rows],
        [
            (1, "", 0),
            (2, "", 0),
            (None, "𝄞", 1),
            (3, "x", 1),
            (3, "x", 1),
            (4, long_text, len(long_text)),
        ],
    )
    assert_columns_preserved(result_rows)


@pytest.fixture(scope="module")
def sample_articles(sample_dir):
    expected = []
    for page_id, url, html in read_stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    return expected


def test_extracts_articles_from_sample_pages(spark, sample_dir, sample_articles):
    result_rows = page_texts(spark, sample_dir).collect()
    assert_rows_equal([row[:4] for row in result_rows], sample_articles)
    assert sum(row.n_marked_blocks == 0 for row in result_rows) > 0.8 * len(result_rows)


def test_extracts_most_sample_articles_without_markup_hints(
    spark, sample_dir, sample_articles
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    result_df = with_main_text(pages_df, trust_markup=False).select(
        "page_id", "url", "text", "n_chars"
    )
    assert len(set(result_df.collect()) & set(sample_articles)) > 0.7 * len(
        sample_articles
    )


def test_empty_table(spark):
    assert with_main_text(create_df(spark, PAGES_SCHEMA, [])).collect() == []
