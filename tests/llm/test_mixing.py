"""Tests for weighted source targets capped by the epoch limit, and for sampling to meet them."""

from collections import Counter

import pytest

from stockwright.llm.mixing import (
    plan_mix,
    explode_epochs,
    round_robin_weights,
    with_targets,
)
from stockwright.llm.queries import source_mix
from tests.llm.samples import (
    assert_columns_preserved,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def reference_water_filling(sizes, weights):
    targets = {}
    while True:
        remaining_budget = sum(sizes.values()) - sum(targets.values())
        uncapped_weight = sum(weights[name] for name in sizes.keys() - targets.keys())
        shares = {
            name: remaining_budget * weights[name] / uncapped_weight
            for name in sizes.keys() - targets.keys()
        }
        capped_targets = {
            name: 3 * sizes[name] for name in shares if shares[name] > 3 * sizes[name]
        }
        if not capped_targets:
            return targets | shares
        targets |= capped_targets


@pytest.mark.parametrize(
    "scale, sources",
    [
        (1, [(100, 1.0, 50), (100, 3.0, 150)]),
        # The second source exceeds its cap only after the first one's excess is redistributed.
        (1, [(10, 5.0, 30), (100, 2.0, 300), (890, 1.0, 670)]),
        (1, [(0, 5.0, 0), (40, 0.0, 0), (60, 1.0, 100)]),
        (5, [(10, 1.0, 30), (20, 9.0, 60)]),
        (1, [(0, 1.0, 0)]),
    ],
    ids=["by weight", "two passes", "empty and unwanted", "all clamped", "no words"],
)
def test_targets_follow_weights_up_to_epoch_limit(spark, scale, sources):
    sources_df = create_df(
        spark, "source_size bigint, weight double, expected bigint", sources
    )
    for row in with_targets(sources_df, scale, 3).collect():
        assert row.target == pytest.approx(row.expected)


def test_sample_corpus_meets_its_targets(spark, sample_dir):
    documents = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    doc_sizes = {}
    source_sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in documents:
        doc_sizes[doc_id] = len(text.encode().split())
        source_sizes[source] += doc_sizes[doc_id]
    weights = {
        name: (5, 2, 1)[rank % 3] for rank, name in enumerate(sorted(source_sizes))
    }
    targets = reference_water_filling(source_sizes, weights)

    rows = source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row["size"] for row in rows} == doc_sizes
    for row in rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row["size"] <= 3 * row["size"]
        assert abs(row.copies - row.target / row.source_size) < 1
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.02)


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, generate_text(5 + n % 9, n), "ab"[n % 2]) for n in range(200)],
    )
    weights_df = create_df(spark, WEIGHTS_SCHEMA, [("a", 3.0), ("b", 1.0)])

    def collect_mix(df, seed):
        return sorted(
            explode_epochs(plan_mix(df, weights_df, seed=seed))
            .select("doc_id", "epoch")
            .collect()
        )

    assert (
        collect_mix(docs_df.repartition(5), 0)
        == collect_mix(docs_df, 0)
        != collect_mix(docs_df, 1)
    )


def test_edge_case_rows(spark):
    rows = [
        (1, "a\tb\nc d", None),
        (None, "e", None),
        (2, None, "b"),
        (3, " ", "b"),
        (4, "x y", "B"),
        (4, "x y", "B"),
        (5, generate_text(99_992, "long"), "é"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr("*", "'old' AS target")
    )
    weights_df = round_robin_weights(docs_df, (5, 2, 1))
    assert_rows_equal(weights_df, [("B", 5.0), ("b", 2.0), ("é", 1.0), (None, 5.0)])
    result_rows = plan_mix(docs_df, weights_df).collect()
    assert_rows_equal(
        [
            (row.doc_id, row["size"], row.source_size, row.target, row.taken)
            for row in result_rows
        ],
        [
            (1, 3, 4, 12.0, 9),
            (None, 1, 4, 12.0, 3),
            (2, 0, 0, 0.0, 0),
            (3, 0, 0, 0.0, 0),
            (4, 2, 4, 12.0, 6),
            (4, 2, 4, 12.0, 6),
            (5, 99_992, 99_992, 99_976.0, 99_992),
        ],
    )
    assert_columns_preserved(result_rows)


def test_empty_table(spark):
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, [])
    assert (
        explode_epochs(plan_mix(docs_df, round_robin_weights(docs_df, (1,)))).collect()
        == []
    )
