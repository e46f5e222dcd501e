"""Tests that grammar-based run detection matches a brute-force scan of all periods and offsets."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm.grammar_runs import RunRule, find_crossing_runs
from stockwright.llm.periodic_runs import longest_run, detect_text_runs, with_runs
from stockwright.llm.queries import collapsed_runs
from stockwright.llm.re_pair import Grammar
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)


def brute_force_periodic_runs(text, rule=RunRule()):
    """Return the word count, the runs as (start, length, period), and the collapsed text."""
    words, periods = (text or "").encode().split(), {}
    for period in range(1, len(words) // rule.min_repeats + 1):
        start = 0
        for is_match, group in groupby(
            left == right for left, right in zip(words, words[period:])
        ):
            count = len(list(group))
            if is_match and count + period >= max(
                rule.min_length, rule.min_repeats * period
            ):
                periods.setdefault((start, count + period), period)
            start += count
    runs = sorted(
        ((*span, period) for span, period in periods.items()), key=lambda r: r[::2]
    )
    dropped = {
        pos
        for start, size, period in runs
        for pos in range(start + period, start + size)
    }
    remaining_words = [word for pos, word in enumerate(words) if pos not in dropped]
    return len(words), runs, b" ".join(remaining_words).decode()


def detect_runs(texts, rule=RunRule()):
    return [
        (row["n_words"], [tuple(run.values()) for run in row["runs"]], row["collapsed"])
        for row in detect_text_runs([text.encode() for text in texts], rule).to_pylist()
    ]


# Generates texts with nested repetitions.
NESTED_REPEATS_STRATEGY = st.recursive(
    st.sampled_from(["a ", "b ", "A\n", "é\t"]),
    lambda inner: st.builds(
        lambda parts, n: "".join(parts) * n, st.lists(inner), st.integers(1, 5)
    ),
    max_leaves=12,
).map(lambda text: text[:700])


@settings(max_examples=400, deadline=None)
@given(
    st.lists(NESTED_REPEATS_STRATEGY | st.text("ab ", max_size=90), max_size=4),
    st.integers(2, 5),
    st.integers(0, 9),
)
def test_matches_brute_force(texts, min_repeats, min_length):
    rule = RunRule(min_length, min_repeats)
    assert detect_runs(texts, rule) == [
        brute_force_periodic_runs(text, rule) for text in texts
    ]


@pytest.mark.parametrize(
    "images", [("ab", "a"), ("ab", "ba"), ("aaaab", "a"), ("aab", "bbbba")]
)
@pytest.mark.parametrize("rule", [RunRule(), RunRule(2, 2)])
def test_self_similar_sequences(images, rule):
    letters = "a"
    while len(letters) < 900:
        letters = "".join(images[letter == "b"] for letter in letters)
    text = " ".join(letters[:900])
    assert detect_runs([text], rule) == [brute_force_periodic_runs(text, rule)]


def encode_word_ids(words):
    return np.unique(np.array(words, str), return_inverse=True)[1]


@given(NESTED_REPEATS_STRATEGY)
def test_nonterminals_expand_consistently_and_no_repeated_pair_remains(text):
    ids = encode_word_ids(text.split())
    grammar = Grammar(ids, np.array([0, len(ids)]))
    rule_counts = Counter(grammar.rules[1:-1].tolist())
    for node, rule in enumerate(grammar.rules[1:-1], 1):
        expansions = [
            ids[grammar.starts[pos] : grammar.ends[pos]].tolist()
            for pos in (node, rule)
        ]
        assert expansions[0] == expansions[1]

    def get_symbol(start, end):
        spanning_nodes = (
            pos
            for pos in range(start + 1, end)
            if grammar.ends[pos] - grammar.starts[pos] == end - start
        )
        return next((-grammar.rules[pos] for pos in spanning_nodes), ids[start])

    boundaries = [
        pos for pos, rule in enumerate(grammar.rules) if rule_counts[rule] < 2
    ]
    pairs = list(pairwise(get_symbol(*span) for span in pairwise(boundaries)))
    assert all(pair not in pairs[pos + 2 :] for pos, pair in enumerate(pairs))


def test_most_frequent_pair_is_replaced_first():
    grammar = Grammar(encode_word_ids(list("abcxabcybc")), np.array([0, 10]))
    assert [(grammar.starts[node], grammar.ends[node]) for node in (2, 1)] == [
        (1, 3),
        (0, 3),
    ]
    assert grammar.rules[2] == grammar.rules[6] == grammar.rules[9] != grammar.rules[1]


def test_repeated_run_is_computed_per_nonterminal_not_per_occurrence():
    text = " ".join(f"word{i} " + "ha ho " * 5 for i in range(1000))
    ids = encode_word_ids(text.split())
    crossing_runs = find_crossing_runs(
        Grammar(ids, np.array([0, len(ids)])), ids, RunRule()
    )
    assert crossing_runs.shape[1] <= 3
    assert detect_runs([text])[0][1] == [(11 * i + 1, 10, 2) for i in range(1000)]


def test_edge_case_rows(spark):
    repeated_text = generate_text(30_000, "loop")
    tied_runs_text = "x " * 6 + "y " * 6
    rows = [
        (1, "go " + "on and\n" * 4 + "on", [(1, 9, 2)], "go on and"),
        (1, "go " + "on and\n" * 4 + "on", [(1, 9, 2)], "go on and"),
        (None, tied_runs_text, [(0, 6, 1), (6, 6, 1)], "x y"),
        (2, "𝄞 𝄞 𝄞 𝄞 𝄞  Ha ha ha ha ha ha", [], "𝄞 𝄞 𝄞 𝄞 𝄞 Ha ha ha ha ha ha"),
        (3, None, [], ""),
        (4, " \n", [], ""),
        (
            5,
            f"{repeated_text} " * 4 + "end " * 200_000,
            [(0, 120_000, 30_000), (120_000, 200_000, 1)],
            f"{repeated_text} end",
        ),
    ]
    docs_df = create_documents_df(spark, [row[:2] for row in rows]).selectExpr(
        "*", "'old' AS runs"
    )
    result_df = with_runs(with_conflicting_columns(docs_df)).withColumn(
        "longest", longest_run("runs")
    )
    actual = result_df.collect()
    assert [(row.doc_id, row.text, row.runs, row.collapsed) for row in actual] == rows
    assert [row.longest and row.longest.start for row in actual] == [
        1,
        1,
        0,
        None,
        None,
        None,
        120_000,
    ]
    assert "Exchange" not in get_executed_plan(result_df)
    assert_columns_preserved(actual)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    rows = read_stored_rows(small_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *brute_force_periodic_runs(text)) for doc_id, text in sorted(rows)
    ]
    assert any(runs for _, _, runs, _ in expected)
    assert sorted(collapsed_runs(spark, small_dir).collect()) == expected


def test_empty_table(spark):
    assert with_runs(create_documents_df(spark, [])).collect() == []


def test_rejects_min_repeats_below_two():
    with pytest.raises(ValueError, match="twice"):
        RunRule(min_repeats=1)
