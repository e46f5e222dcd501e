"""Tests that Block-Max MaxScore matches exhaustive scoring while decompressing far fewer blocks."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stockwright.llm.max_score import TopKRanking
from stockwright.llm.postings import (
    BLOCK_POSTINGS,
    Shard,
    build_shard,
    compress,
    decompress,
)
from stockwright.llm.queries import BEST_MATCHES_SQL, best_matches
from stockwright.llm.search import _search_shard, build_index, search
from tests.llm.samples import (
    create_documents_df,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

QUERIES_SCHEMA = "item_id string, text string"


def tokenize(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_bm25(rows, queries, top_k=10, k1=8, b=90):
    doc_term_counts = [
        (doc_id, Counter(tokenize(text))) for doc_id, text in rows if tokenize(text)
    ]
    doc_freqs = Counter(term for _, counts in doc_term_counts for term in counts)
    total_tokens = sum(counts.total() for _, counts in doc_term_counts)
    query_terms = defaultdict(set)
    ranked = []
    for item_id, text in queries:
        query_terms[item_id].update(tokenize(text))

    def score(counts, terms):
        length_norm = k1 * (
            100 - b + b * counts.total() * len(doc_term_counts) // total_tokens
        )
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_counts) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * counts[term] // (1000 * counts[term] + length_norm))
            for term in terms & counts.keys()
        )

    for item_id, terms in query_terms.items():
        scored = [(doc_id, score(counts, terms)) for doc_id, counts in doc_term_counts]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranked += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scored[:top_k], 1)
            if hit[1]
        ]
    return ranked


def generate_skewed_texts(count, max_length, seed):
    """Generate synthetic texts with Zipf-distributed term frequencies."""
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, max_length, count)
    return [
        " ".join(f"t{term}" for term in rng.zipf(1.25, size) % 3000) for size in lengths
    ]


@given(st.lists(st.integers(0, 2**62)))
def test_compression_round_trip(numbers):
    assert decompress(compress(np.array(numbers, np.int64))[0]).tolist() == numbers


class CountingShard(Shard):
    decompressed = 0

    def postings(self, blocks):
        self.decompressed += len(blocks)
        return super().postings(blocks)


def test_list_and_block_max_pruning_each_skip_blocks_without_changing_results():
    texts = sorted(
        (text.encode() for text in generate_skewed_texts(20_000, 60, 0)), key=len
    )
    row = build_shard(
        pa.array(range(len(texts))), texts, lambda n: 24 * n
    ).to_struct_array()[0]
    exhaustive, list_pruned, block_pruned = (CountingShard(row) for _ in range(3))
    doc_freqs = row["holders"].values.to_numpy()
    terms = block_pruned.terms.to_pylist()
    list_pruned.block_maxima[:-1] = list_pruned.list_maxima.repeat(
        -(-doc_freqs // BLOCK_POSTINGS)
    )

    for query in generate_skewed_texts(25, 12, 1):
        term_ids = np.array([terms.index(term) for term in set(query.split())])
        weights = (1000 * np.log(len(texts) / doc_freqs[term_ids])).astype(np.int64) + 1
        rankings = {
            exhaustive: TopKRanking(len(texts)),
            list_pruned: TopKRanking(5),
            block_pruned: TopKRanking(5),
        }
        for shard, ranking in rankings.items():
            ranking.search(shard, term_ids, weights)
        assert len({tuple(ranking.best()[:5]) for ranking in rankings.values()}) == 1
    assert (
        block_pruned.decompressed
        < 0.95 * list_pruned.decompressed
        < 0.6 * exhaustive.decompressed
    )


def make_shard(texts):
    texts = [text.encode() for text in texts]
    return Shard(
        build_shard(pa.array(range(len(texts))), texts, lambda n: n).to_struct_array()[
            0
        ]
    )


@pytest.fixture
def decompressed(monkeypatch):
    """Record the input size in bytes of each decompress call."""
    sizes = []

    def record_and_decompress(encoded):
        sizes.append(len(encoded))
        return decompress(encoded)

    monkeypatch.setattr("stockwright.llm.postings.decompress", record_and_decompress)
    return sizes


def test_decompressed_blocks_are_cached_across_queries(decompressed):
    shard = make_shard(generate_skewed_texts(3000, 60, 4))
    first = TopKRanking(5)
    second = TopKRanking(5)
    term_ids = np.arange(12)
    weights = np.arange(12) + 1
    first.search(shard, term_ids, weights)
    call_count = len(decompressed)
    second.search(shard, term_ids, weights)
    assert second.best() == first.best() and len(decompressed) == call_count > 0


def test_decompresses_short_posting_lists_in_one_batch_and_skips_unqueried_lists(
    decompressed,
):
    shard = make_shard(f"common t{i}" for i in range(100))
    terms = [*[f"t{i}" for i in range(20)], "unknown"]
    queries = pa.array([{"terms": [{"term": term, "weight": 1}]} for term in terms])
    rankings = [TopKRanking(5) for _ in terms]
    _search_shard(shard, queries, rankings)
    actual = [[doc_id for doc_id, _ in ranking.best()] for ranking in rankings]
    assert actual == [*[[i] for i in range(20)], []]
    assert decompressed == [20 * 2]


def test_score_upper_bounds_equal_weighted_sum_of_block_maxima():
    shard = make_shard(generate_skewed_texts(3000, 60, 5))
    term_ids = np.arange(40)
    weights = np.arange(40) + 1
    doc_indices = np.arange(70, 3000, 7)
    expected = weights @ shard.block_maxima[shard.blocks_at(term_ids, doc_indices)]
    assert shard.ceilings(term_ids, weights, doc_indices).tolist() == expected.tolist()


@pytest.mark.parametrize(
    "shard_bytes, block_bytes, size, k1, b",
    [(10**7, 10**7, 10, 8, 90), (4000, 10**7, 3, 0, 0), (4000, 900, 40, 20, 100)],
    ids=["large shards", "small shards and many ties", "queries in blocks"],
)
def test_matches_brute_force(spark, monkeypatch, shard_bytes, block_bytes, size, k1, b):
    monkeypatch.setattr("stockwright.llm.search.SHARD_BYTES", shard_bytes)
    monkeypatch.setattr("stockwright.llm.search.QUERY_BLOCK_BYTES", block_bytes)
    texts = generate_skewed_texts(2000, 50, 2)
    texts += texts[:1] * 1000
    rows = list(zip(random.Random(0).sample(range(-1000, 2000), len(texts)), texts))
    queries = [
        (f"q{n}", text)
        for n, text in enumerate([texts[0], *generate_skewed_texts(30, 25, 3)])
    ]
    index_df = build_index(create_documents_df(spark, rows).coalesce(2), k1, b)
    result_df = search(index_df, create_df(spark, QUERIES_SCHEMA, queries), size)
    assert_rows_equal(result_df, brute_force_bm25(rows, queries, size, k1, b))


def test_edge_case_rows_with_persisted_index(spark, out_dir):
    long_text = generate_text(150_000, "long")
    rows = [
        (2, "É_b"),
        (None, "É b"),
        (1, "b, É"),
        (1, "b, É"),
        (3, "é B"),
        (-(2**63), "b É"),
    ]
    rows += [(4, None), (5, ""), (6, "?!"), (7, f"{long_text} 𝄞")]
    queries = [
        ("tie", "É É b"),
        (None, "𝄞"),
        ("split", "é"),
        ("split", "𝄞"),
        ("split", "𝄞"),
    ]
    queries += [
        ("null", None),
        ("empty", "..."),
        ("unknown", "zzz"),
        ("long", long_text),
    ]
    build_index(
        with_conflicting_columns(create_documents_df(spark, rows))
    ).write.parquet(out_dir)
    queries_df = with_conflicting_columns(
        create_df(spark, QUERIES_SCHEMA, queries)
    ).selectExpr("*", "0 AS score")
    result_df = search(spark.read.parquet(out_dir), queries_df)
    assert_rows_equal(result_df, brute_force_bm25(rows, queries))
    tied_rows = result_df.filter("item_id = 'tie'").orderBy("rank").collect()
    assert [row.doc_id for row in tied_rows] == [-(2**63), 1, 1, 2, None, 3]


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    result_df = best_matches(spark, sample_dir)
    assert result_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_rows_equal(result_df, run_corpus_sql(sample_dir, BEST_MATCHES_SQL))


def test_empty_tables(spark):
    docs_df = create_documents_df(spark, [(1, "a")])
    queries_df = create_df(spark, QUERIES_SCHEMA, [("q", "a")])
    assert (
        search(build_index(create_documents_df(spark, [])), queries_df).collect() == []
    )
    assert (
        search(
            build_index(create_documents_df(spark, [(1, None)])), queries_df
        ).collect()
        == []
    )
    assert (
        search(build_index(docs_df), create_df(spark, QUERIES_SCHEMA, [])).collect()
        == []
    )
