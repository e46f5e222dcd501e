"""Extract the main text of web pages by removing their site's template.

Each block element's subtree gets two hashes: one including its text and one of its shape (structure
only). Spark counts the hashes per host, and subtrees that recur on many of its pages are removed.
They match either by text (e.g. a tagline) or by shape (e.g. a menu or advert with changing text).
The article's shape also recurs, so a shape is only counted on pages where it is outside the article.

Frequency counts miss boilerplate on hosts with few pages, and boilerplate that is rare on its host.
Any remaining elements that the markup identifies as boilerplate are therefore removed as well.
"""

from collections.abc import Iterator, Mapping
from enum import IntEnum
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from stockwright.llm.corpus import unique_column_name, with_lookup_struct
from stockwright.llm.html_article import Article
from stockwright.llm.html_markup import BoilerplateMark
from stockwright.llm.html_tree import Element, Page, hash_text
from stockwright.llm.words import iter_utf8_batches
from stockwright.sources.scratch import materialize, working_tables

# Minimum number and share of a host's pages that must contain a subtree for it to be template.
MIN_PAGES = 3
MIN_SHARE = 0.01

# Prose also recurs through quoting and copying, so thresholds inside an article are much higher.
MIN_SHARE_IN_LIKELY_ARTICLE = 0.25
MIN_PAGES_IN_DECLARED_ARTICLE = 8
MIN_SHARE_IN_DECLARED_ARTICLE = 0.7

# A shape must be outside the article on at least this share of the pages that contain it.
MIN_SHARE_OUTSIDE = 0.7

# Templates of the hosts with the most pages are broadcast, subject to both limits.
MAX_BROADCAST_HOSTS = 1000
MAX_BROADCAST_HASHES = 500_000

_HOST_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]+\]|[^/?#:\s]+)"

_HASH_LIST_TYPE = pa.list_(pa.int64())
_OUTLINE_TYPE = pa.struct(
    {"content": pa.int64(), "counted": _HASH_LIST_TYPE, "exempt": _HASH_LIST_TYPE}
)
_EXTRACTION_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_template_blocks": pa.int64(),
        "n_marked_blocks": pa.int64(),
    }
)


class Region(IntEnum):
    """An element's location relative to the article. Higher values have stricter removal rules."""

    OUTSIDE = 1
    IN_LIKELY_ARTICLE = 2
    IN_DECLARED_ARTICLE = 3
    AROUND_ARTICLE = 4


# Maps each hash that recurs on a host to the highest region in which it is removed.
Template = Mapping[int, int]


class ExtractionResult(NamedTuple):
    """A page's main text, and the number of blocks removed by the template and then by markup."""

    text: str
    n_template_blocks: int
    n_marked_blocks: int


def extract_host(url_col: str) -> Column:
    """Return the lowercase host of a URL, without user info or port; null if it has no host."""
    return F.nullif(F.lower(F.regexp_extract(url_col, _HOST_PATTERN, 1)), F.lit(""))


def _iter_element_regions(
    page: Page, article: Article
) -> Iterator[tuple[Element, Region]]:
    """Yield each element with its region, parents before children."""
    in_article = set(article.containers)
    enclosing = set()
    for element in article.containers:
        while element not in enclosing:
            enclosing.add(element)
            element = page.elements[element.parent]
    article_region = (
        Region.IN_DECLARED_ARTICLE if article.is_declared else Region.IN_LIKELY_ARTICLE
    )
    for element in page.elements:
        if element in enclosing:
            yield element, Region.AROUND_ARTICLE
        elif page.elements[element.parent] in in_article:
            in_article.add(element)
            yield element, article_region
        else:
            yield element, Region.OUTSIDE


def _is_marked_boilerplate(element: Element, region: Region, article: Article) -> bool:
    """Return whether the markup flags an element as boilerplate. Article containers are exempt."""
    _, mark, role = element.markup
    if region == Region.OUTSIDE:
        return (
            article.is_declared
            or mark > BoilerplateMark.NONE
            or article.is_mostly_links(element)
        )
    is_candidate = (
        mark > BoilerplateMark.NONE or role == "article"
    ) and region != Region.AROUND_ARTICLE
    return is_candidate and not article.holds_most_prose(element)


def extract_main_text(page: Page, template: Template | None = None) -> ExtractionResult:
    """Extract a page's text, removing the site template and then boilerplate flagged by markup."""
    template = template or {}
    article = Article(page, template)
    template_indices = set()
    marked_indices = set()
    wrappers = set()
    for index, (element, region) in enumerate(_iter_element_regions(page, article)):
        max_region = max(
            template.get(element.subtree, 0), template.get(element.shape, 0)
        )
        if max_region >= region or element.parent in template_indices:
            template_indices.add(index)
        elif (
            element.parent in marked_indices
            or page.trusts_markup
            and _is_marked_boilerplate(element, region, article)
        ):
            marked_indices.add(index)
        elif region == Region.AROUND_ARTICLE and article.is_declared:
            wrappers.add(element)
    wrappers.difference_update(article.containers)

    remaining = [
        (index, text) for index, text in page.blocks if index not in template_indices
    ]
    lines = [
        text
        for i, text in remaining
        if i not in marked_indices and page.elements[i] not in wrappers
    ]
    return ExtractionResult(
        "\n".join(lines), len(page.blocks) - len(remaining), len(remaining) - len(lines)
    )


def compute_outline(page: Page) -> tuple[int, list[int], list[int]]:
    """Return a page's main content hash, its template candidate hashes and its article's shapes."""
    counted = set()
    exempt = set()
    boilerplate_indices = set()
    for index, (element, region) in enumerate(
        _iter_element_regions(page, Article(page))
    ):
        if element.shape is not None:
            counted.add(element.subtree)
            (counted if region == Region.OUTSIDE else exempt).add(element.shape)
        is_marked = element.markup.mark and region != Region.AROUND_ARTICLE
        if (
            is_marked
            or region == Region.OUTSIDE
            or element.parent in boilerplate_indices
        ):
            boilerplate_indices.add(index)
    content_hash = hash_text(
        "\n".join(
            text for index, text in page.blocks if index not in boilerplate_indices
        )
    )
    return content_hash, sorted(counted - exempt), sorted(exempt)


def _outline_column(trust_markup: bool) -> Column:
    @F.arrow_udf(from_arrow_type(_OUTLINE_TYPE))
    def outline_udf(html_array: pa.Array) -> pa.Array:
        pages = (
            Page(html.decode(), trust_markup)
            for batch in iter_utf8_batches(html_array)
            for html in batch
        )
        return pa.array([compute_outline(page) for page in pages], _OUTLINE_TYPE)

    return outline_udf("html")


def detect_site_templates(
    pages: DataFrame,
    min_pages: int = MIN_PAGES,
    min_share: float = MIN_SHARE,
    trust_markup: bool = True,
) -> DataFrame:
    """Return the ``template`` of each ``host`` that has one, as a map from hash to :class:`Region`.

    Pages are deduplicated by content so that a mirrored article is not mistaken for a template.
    Regardless of host size, a template has at most ``1 / min_share`` times as many hashes as the
    host's average page. The result is computed eagerly and can be saved and applied to later crawls.
    """

    def meets_threshold(count: int, share: float) -> Column:
        return (F.col("pages") >= count) & (
            F.col("pages") >= share * F.col("host_pages")
        )

    meets_declared_threshold = meets_threshold(
        MIN_PAGES_IN_DECLARED_ARTICLE, MIN_SHARE_IN_DECLARED_ARTICLE
    )
    max_region = (
        F.when(meets_declared_threshold, Region.IN_DECLARED_ARTICLE.value)
        .when(
            meets_threshold(min_pages, MIN_SHARE_IN_LIKELY_ARTICLE),
            Region.IN_LIKELY_ARTICLE.value,
        )
        .otherwise(Region.OUTSIDE.value)
    )
    host_pages_df = pages.select(extract_host("url").alias("host"), "html").dropna()
    with working_tables(pages.sparkSession) as materialize_temp:
        deduplicated_df = materialize_temp(
            host_pages_df.select("host", _outline_column(trust_markup).alias("outline"))
            .groupBy("host", "outline.content")
            .agg(F.min("outline").alias("outline"))
            .select("host", "outline.counted", "outline.exempt")
        )
        host_sizes_df = deduplicated_df.groupBy("host").agg(
            F.count("*").alias("host_pages")
        )
        hashes = F.posexplode(F.concat("counted", "exempt")).alias("number", "hash")
        return materialize(
            deduplicated_df.select("host", F.size("counted").alias("n_counted"), hashes)
            .groupBy("host", "hash")
            .agg(
                F.expr("count_if(number < n_counted) AS pages"),
                F.count("*").alias("seen"),
            )
            .where(F.col("pages") >= MIN_SHARE_OUTSIDE * F.col("seen"))
            .join(host_sizes_df, "host")
            .where(meets_threshold(min_pages, min_share))
            .groupBy("host")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("hash", max_region))).alias(
                    "template"
                )
            )
        )


def _collect_largest_host_templates(
    pages: DataFrame, templates: DataFrame
) -> dict[str, Template]:
    """Collect the largest hosts' templates, including empty ones, up to the broadcast limits."""
    host_sizes_df = pages.groupBy(extract_host("url").alias("host")).count().dropna()
    host_sizes_df = host_sizes_df.join(
        templates.select("host", F.size("template").alias("hashes")), "host", "left"
    )
    largest_hosts = host_sizes_df.orderBy(F.desc("count"), "host").take(
        MAX_BROADCAST_HOSTS
    )
    running_totals = accumulate(row.hashes or 0 for row in largest_hosts)
    hosts = [
        row.host
        for row, total in zip(largest_hosts, running_totals)
        if total <= MAX_BROADCAST_HASHES
    ]
    template_rows = (
        templates.where(F.col("host").isin(hosts)).select("host", "template").collect()
    )
    return dict.fromkeys(hosts, {}) | dict(template_rows)


def with_main_text(
    pages: DataFrame, templates: DataFrame | None = None, trust_markup: bool = True
) -> DataFrame:
    """Add the :class:`ExtractionResult` fields and ``n_chars`` to rows of ``url`` and ``html``.

    The text has one line per block, in page order. ``templates`` defaults to running
    :func:`detect_site_templates` on ``pages``. If ``trust_markup`` is false, only the templates
    determine what is removed. Templates of the largest hosts are broadcast. Any others are joined,
    with the join key salted for pages of the largest hosts to avoid skew.

    A null or empty page gives an empty text. No template applies if the URL is null or has no host.
    Pages are parsed in full regardless of length or depth, and ties between candidate articles go
    to the first. All rows are returned, including duplicates, and empty input gives empty output.
    Existing columns with the output names are overwritten, and all others pass through.
    """
    if templates is None:
        templates = detect_site_templates(pages, trust_markup=trust_markup)
    top_templates = _collect_largest_host_templates(pages, templates)
    host = extract_host("url")
    broadcast_templates = pages.sparkSession.sparkContext.broadcast(top_templates)

    @F.arrow_udf(from_arrow_type(_EXTRACTION_TYPE))
    def extract_udf(
        html_array: pa.Array, hosts: pa.Array, joined_templates: pa.Array
    ) -> pa.Array:
        results, current_host, template = [], None, None
        for html, page_host, joined_template in zip(
            html_array, hosts.to_pylist(), joined_templates
        ):
            if page_host != current_host:
                current_host = page_host
                template = (
                    dict(joined_template.as_py())
                    if joined_template.is_valid
                    else broadcast_templates.value.get(page_host)
                )
            results.append(
                extract_main_text(Page(html.as_py() or "", trust_markup), template)
            )
        return pa.array(results, _EXTRACTION_TYPE)

    result_col = unique_column_name(pages, "result")
    other_templates_df = templates.where(~F.col("host").isin(*top_templates))
    if other_templates_df.isEmpty():
        extracted_df = pages.withColumn(
            result_col, extract_udf("html", host, F.lit(None).cast("int"))
        )
    else:
        lookup_df = other_templates_df.select(F.col("host").alias("key"), "template")
        salted_key = F.concat(F.lit("/"), F.hash("url", "html").cast("string"))
        join_key = F.when(
            host.isNull() | host.isin(*top_templates), salted_key
        ).otherwise(host)
        joined_df, lookup_col = with_lookup_struct(pages, join_key, lookup_df)
        template = F.col(lookup_col)["template"]
        extracted_df = joined_df.withColumn(
            result_col, extract_udf("html", host, template)
        ).drop(lookup_col)
    output_columns = {
        name: F.col(result_col)[name] for name in ExtractionResult._fields
    }
    output_columns["n_chars"] = F.length(output_columns["text"]).cast("long")
    return extracted_df.withColumns(output_columns).drop(result_col)
