"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import components, near_dedup
from stockwright.llm.components import connected_components
from stockwright.llm.near_dedup import drop_near_duplicates, near_duplicate_groups
from stockwright.llm.queries import NEAR_DUPLICATES_SQL, near_duplicates
from stockwright.llm.superminhash import choose_band_layout, compute_signatures
from stockwright.llm.words import GOLDEN_GAMMA, mix64, compute_shingle_sets
from stockwright.sources.scratch import working_tables
from tests import support
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    run_corpus_sql,
    read_stored_rows,
    with_conflicting_columns,
    words,
)


def get_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width, 0) + 1) if tokens else ()
    return {tuple(tokens[start : start + width]) for start in starts}


def brute_force_near_dedup(rows, width):
    shingles = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            min(groups[doc_id]),
            min(groups[doc_id]) == doc_id,
        )
        for doc_id in shingles
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("aAbé \n ", max_size=40), min_size=2, max_size=4),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_set_and_intersection_sizes(texts, width):
    hashed = compute_shingle_sets([text.encode() for text in texts], width)
    exact = [get_shingles(text, width) for text in texts]
    assert [len(shingles) for shingles in hashed] == [
        len(shingles) for shingles in exact
    ]
    assert len(np.intersect1d(hashed[0], hashed[-1])) == len(exact[0] & exact[-1])


def test_early_stopping_matches_full_permutation_signature():
    sets = [
        np.arange(size, dtype=np.uint64) * 7919 + size for size in (1, 3, 40, 0, 300)
    ]
    for elements, signature in zip(sets, compute_signatures(sets, 16)):
        min_hashes = [2**64 - 1] * 16
        for element in elements:
            slots = list(range(16))
            draws = mix64(element + np.arange(1, 17, dtype=np.uint64) * GOLDEN_GAMMA)
            for rank, draw in enumerate(draws.tolist()):
                swap_index = rank + (draw % 2**24 * (16 - rank) >> 24)
                slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
                min_hashes[slots[rank]] = min(
                    min_hashes[slots[rank]], rank << 40 | draw >> 24
                )
        assert signature.tolist() == min_hashes


def test_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = np.random.default_rng(0).integers(2**63, size=(500, 60), dtype=np.uint64)
    estimates = (
        compute_signatures(elements[:, :45], 128)
        == compute_signatures(elements[:, 15:], 128)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / 128


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 0.9, 1.0])
def test_band_layout_bounds_false_negative_rate(threshold):
    bands, rows_per_band = choose_band_layout(threshold, 1e-5)
    assert (1 - threshold**rows_per_band) ** bands <= 1e-5


@pytest.mark.parametrize("portion", [7, 10_000])
def test_connected_components_of_chain_and_star_across_partitions(
    spark, monkeypatch, portion
):
    monkeypatch.setattr(components, "LINKS_PER_PORTION", portion)
    monkeypatch.setattr("stockwright.operators.relational.MAX_BROADCAST_KEYS", portion)
    batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": portion}
    chain = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *[(9999, leaf) for leaf in range(1000, 1200)],
        (-5, -5),
    ]
    with (
        support.settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ),
        support.settings(spark, batch_conf),
        working_tables(spark) as materialize,
    ):
        result_df = connected_components(
            support.create_df(spark, "node bigint, parent bigint", edges), materialize
        )
        expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
            [*range(1001, 1200), 9999], 1000
        )
        support.assert_rows_equal(result_df, expected.items())


def test_hub_node_contracts_to_one_edge_per_partition_before_shuffle(spark):
    edges_df = spark.range(0, 50_000, numPartitions=5).selectExpr(
        "99999L AS node", "id AS parent"
    )
    assert components._contract_edges(edges_df).filter("node = 99999").count() == 5


def test_matches_all_pairs_just_above_threshold_and_none_just_below(spark):
    rng, rows, similarities = random.Random(0), [], []
    for i in range(4500):
        tokens = words(rng.randint(30, 300), i)
        edited = list(tokens)
        for pos in rng.sample(
            range(len(tokens)), round(len(tokens) * rng.uniform(0.016, 0.024))
        ):
            edited[pos] = f"changed{pos}"
        rows += [(2 * i, " ".join(tokens)), (2 * i + 1, " ".join(edited))]
        left, right = (get_shingles(text, 5) for _, text in rows[-2:])
        similarities.append(Fraction(len(left & right), len(left | right)))
    assert (
        sum(Fraction(4, 5) <= jaccard <= Fraction(17, 20) for jaccard in similarities)
        > 2500
    )
    duplicates_df = near_duplicate_groups(create_documents_df(spark, rows)).filter(
        "NOT kept"
    )
    matching_pairs = [
        i for i, jaccard in enumerate(similarities) if jaccard >= Fraction(4, 5)
    ]
    support.assert_rows_equal(
        duplicates_df.select("doc_id", "component_id"),
        [(2 * n + 1, 2 * n) for n in matching_pairs],
    )


def test_large_duplicate_group_shuffles_each_text_about_once(spark, monkeypatch):
    row_counts = []
    original_verify = near_dedup._verified_links

    def count_and_verify(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_verify(cells_df, *args)

    monkeypatch.setattr(near_dedup, "_verified_links", count_and_verify)
    base = words(200, "base")
    rows = [
        (n, " ".join([*base[: n % 200], f"x{n}", *base[n % 200 :]]))
        for n in range(3000)
    ]
    assert drop_near_duplicates(create_documents_df(spark, rows)).collect() == rows[:1]
    assert sum(row_counts) < 1.1 * len(rows)


def test_sample_corpus_matches_brute_force(spark, small_dir):
    expected = brute_force_near_dedup(
        read_stored_rows(small_dir, "documents", "doc_id", "text"), 4
    )
    assert not all(is_kept for *_, is_kept in expected)
    support.assert_rows_equal(near_duplicates(spark, small_dir), expected)


def test_larger_sample_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, NEAR_DUPLICATES_SQL)
    support.assert_rows_equal(near_duplicates(spark, sample_dir), expected)


def test_skewed_buckets_lose_no_matches(spark, monkeypatch):
    monkeypatch.setattr("stockwright.llm.near_dedup.TILE_SHINGLES", 6000)
    monkeypatch.setattr("stockwright.operators.relational.MAX_BROADCAST_KEYS", 4)
    rng, base = random.Random(0), words(100, "base")

    def mutate(tokens, num_edits):
        edit_positions = set(rng.sample(range(len(tokens)), num_edits))
        return [
            f"x{rng.random()}" if pos in edit_positions else word
            for pos, word in enumerate(tokens)
        ]

    distant_variants = [mutate(base, 4) for _ in range(40)]
    texts = [
        *distant_variants,
        *[mutate(variant, 2) for variant in distant_variants[::2]],
        base,
    ]
    texts += [mutate(base, rng.randint(1, 3)) for _ in range(60)]
    texts += [base[:70] + words(30, seed) for seed in range(40)]
    rows = [(doc_id, " ".join(text)) for doc_id, text in enumerate(texts)]
    expected = brute_force_near_dedup(rows, 5)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 120
    support.assert_rows_equal(
        near_duplicate_groups(create_documents_df(spark, rows)).drop("key"), expected
    )


def test_threshold_boundary_and_edge_case_rows(spark):
    long_text = generate_text(80_000, "long")
    rows = [
        (1, "a b c d e f g h i", 5, 1),
        (2, "A  b\nc d e f g h", 4, 1),
        (3, "a b c d e f g", 3, 3),
        (4, "É x", 1, 4),
        (5, "é x", 1, 5),
        (None, "é X", 1, 5),
        (None, "alone", 1, None),
        (6, None, 0, 6),
        (7, " ", 0, 7),
        (8, " ", 0, 8),
        (9, "twice", 1, 9),
        (9, "twice", 1, 9),
        (11, long_text, 79_996, -1),
        (-1, f"{long_text} more", 79_997, -1),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [row[:2] for row in rows])
    )
    expected = [
        (doc_id, size, group, doc_id == group) for doc_id, _, size, group in rows
    ]
    support.assert_rows_equal(near_duplicate_groups(docs_df).drop("key"), expected)

    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [1, 3, 4, 5, None, 6, 7, 8, 9, -1]
    )
    assert_columns_preserved(deduped_df.collect())


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []


def test_keeps_one_document_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (doc_id, f"{generate_text(100, doc_id)} {suffix}")
        for doc_id in (1, None)
        for suffix in "abc"
    ]
    deduped_rows = (
        drop_near_duplicates(create_documents_df(spark, rows))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.doc_id for row in deduped_rows] == [None, 1] and set(
        deduped_rows
    ) <= set(rows)
