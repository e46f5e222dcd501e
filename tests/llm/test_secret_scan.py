"""Tests that the trigram-indexed secret scan matches a brute-force regex scan."""

import re
from collections import Counter
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm.queries import secret_findings
from stockwright.llm.secret_scan import (
    RULES,
    SecretRule,
    find_candidates,
    build_trigram_index,
    with_secret_spans,
)
from stockwright.llm.trigram_query import MATCH_ALL, build_trigram_query
from stockwright.sources.scratch import materialize
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

# All credentials in this file are fake test data.
HEX_TOKEN = "0123456789abcdef" * 2
FAKE_AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
TEXTS = [
    f'é𝄞 token = "{HEX_TOKEN}" and {HEX_TOKEN[1:]} and {HEX_TOKEN}0',
    "PassWord':'12345678 secret=1234567 API_KEY=abc.def/gh apikey : ++++++++",
    "token=token = abcdefgh",
    "toKen=abcdefgh İ passwd=abcdefgh",
    f"{FAKE_AWS_ACCESS_KEY} {FAKE_AWS_ACCESS_KEY[:15]} {FAKE_AWS_ACCESS_KEY[:16]} {FAKE_AWS_ACCESS_KEY.lower()} secret={FAKE_AWS_ACCESS_KEY}",
    f"-----BEGIN RSA PRIVATE KEY----- ghp_{'a1B' * 12} xoxb-000000-example",
    "eyJexample0.eyJexample1.signature0 https://user:example@host.example/",
    "secret, token and password are only words here",
    "ab",
    "",
    None,
    f"{generate_text(40_000, 'long')} " + f"{HEX_TOKEN}\n" * 3000,
]


def brute_force_scan(text, rules=RULES):
    return sorted(
        (match.start(), rule_index, match.end(), rule.kind)
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_chars
    )


def matches_query(query, text):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(term, text) for term in query.terms
    )


@pytest.mark.parametrize(
    "pattern, trigrams",
    [
        ("AKIA[A-Z0-9]+", "aki kia"),
        ("api_?key", "api pi_ i_k _ke key pik ike"),
        ("(abc|xyz)+.*end", "abc xyz end"),
        (r"\bg[hi]p{2}", "ghp hpp gip ipp"),
        ("abc(def)*", "abc"),
        ("abc|x", ""),
        ("[0-9a-f]{32,}", ""),
        ("aéb[^c]d", ""),
    ],
)
def test_extracts_required_trigrams(pattern, trigrams):
    query = build_trigram_query(pattern)
    assert query.trigrams() == set(trigrams.split())
    assert (query == MATCH_ALL) == (not trigrams)


REGEX_STRATEGY = st.recursive(
    st.sampled_from(["a", "b", "ab", "Bca", "cab", "[ab]", "[^a]", ".", "é"]),
    lambda inner: st.builds(
        str.format,
        st.sampled_from(
            [
                "{}{}",
                "(?:{}|{})",
                "({})?{}",
                "{}(?:{})+",
                "{}(?:{})*",
                "{}(?:{}){{2,4}}",
                "(?:{}){{2}}{}",
            ]
        ),
        inner,
        inner,
    ),
    max_leaves=6,
)


@settings(max_examples=150, deadline=None)
@given(REGEX_STRATEGY, st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    assert matches_query(
        build_trigram_query(pattern),
        data.draw(st.from_regex(pattern, alphabet="abcBé", fullmatch=True)),
    )


def test_rejects_pattern_matching_empty_string():
    with pytest.raises(ValueError, match="empty string"):
        build_trigram_query("a*")


def test_index_returns_only_candidates_with_all_trigrams(spark):
    rows = [
        (0, "a secret"),
        (1, "sec ret"),
        (63, "SECRET"),
        (64, "nothing"),
        (-1, "ecret sec"),
    ]
    candidates_df = find_candidates(
        build_trigram_index(create_documents_df(spark, rows)),
        [build_trigram_query("secret")],
    )
    assert dict(candidates_df.collect()) == {0: [1 - 2**63], -1: [-(2**63)]}
    assert "Python" not in get_executed_plan(
        candidates_df
    ) and "Arrow" not in get_executed_plan(candidates_df)


def test_matches_brute_force_on_edge_case_rows(spark):
    rows = [(i * 29 - 70, text) for i, text in enumerate(TEXTS)]
    rows += [rows[0], (rows[0][0], TEXTS[1]), (None, TEXTS[4])]
    actual = with_secret_spans(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert list(map(tuple, row.spans)) == brute_force_scan(row.text)
    assert {span.kind for row in actual for span in row.spans} == {
        rule.kind for rule in RULES
    }
    assert brute_force_scan(TEXTS[0]) == [
        (3, 0, 44, "assign"),
        (12, 2, 44, "hex"),
        (86, 2, 119, "hex"),
    ]
    assert_columns_preserved(actual)


@pytest.mark.parametrize(
    "pattern", ["only (words|signs)", r"\d{8}"], ids=["indexed", "full scan"]
)
def test_custom_rule_with_materialized_index(spark, pattern):
    docs_df = create_documents_df(spark, enumerate(TEXTS[:-1]))
    rules = [SecretRule("own", pattern)]
    for row in with_secret_spans(
        docs_df, rules, materialize(build_trigram_index(docs_df))
    ).collect():
        assert list(map(tuple, row.spans)) == brute_force_scan(row.text, rules)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    reference_rules = [
        RULES[0],
        SecretRule("access", "AKIA[A-Z0-9]+", 0, 16),
        SecretRule("hex", "[0-9a-f]+", 0, 32),
    ]
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}"
            for start, _, end, kind in brute_force_scan(text, reference_rules)
        )
        counts = [serialized_spans.count(rule.kind) for rule in reference_rules]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(secret_findings(spark, sample_dir), expected)


def test_empty_table(spark):
    assert with_secret_spans(create_documents_df(spark, [])).collect() == []
