"""Tests for SimHash fingerprints and the near-duplicate search by Hamming distance."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from stockwright.llm.fingerprints import (
    fingerprints,
    find_near_fingerprint_pairs,
    with_neighbours,
)
from stockwright.llm.queries import similar_fingerprints
from tests.llm.samples import (
    create_documents_df,
    get_executed_plan,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, create_df

FINGERPRINTS_SCHEMA = "doc_id bigint, fingerprint bigint"


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def hamming_distance(first, second):
    return ((first ^ second) % 2**64).bit_count()


def reference_simhash(text):
    tokens, votes = [], [0] * 64
    for word in (text or "").lower().split():
        tokens += [word] if len(word) <= 24 else word
    for start in range(max(len(tokens) - 3, 0) + 1):
        shingle = " ".join(tokens[start : start + 3]).encode()
        shingle_hash, weight = xxh64_intdigest(shingle, seed=42), len(shingle)
        votes = [
            vote + (weight if shingle_hash >> bit & 1 else -weight)
            for bit, vote in enumerate(votes)
        ]
    return to_signed_int64(sum(1 << bit for bit in range(64) if votes[bit] > 0))


def test_matches_reference_simhash_on_edge_case_rows(spark):
    texts = [
        None,
        "",
        " \n",
        "one",
        "Two  WORDS",
        "aa bb cc dd",
        "Été 𝄞 " * 9,
        generate_text(30_000, "long"),
    ]
    texts += [f"a {'𝄞' * 24} {'𝄞b' * 12}c d", "x" * 25]
    rows = [*enumerate(texts), (3, "one"), (3, "other"), (None, generate_text(50, 1))]
    result_df = fingerprints(with_conflicting_columns(create_documents_df(spark, rows)))
    assert_rows_equal(
        result_df, {(doc_id, reference_simhash(text)) for doc_id, text in rows}
    )
    assert reference_simhash(None) == reference_simhash(" ") == 0
    assert "Python" not in get_executed_plan(
        result_df
    ) and "Arrow" not in get_executed_plan(result_df)


def test_single_character_edit_flips_few_bits_in_text_without_spaces(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(100):
        text = "".join(chr(rng.randrange(0x4E00, 0x5A00)) for _ in range(2000))
        position = rng.randrange(len(text))
        rows += [(doc_id, text), (~doc_id, f"{text[:position]}?{text[position + 1 :]}")]
    simhashes = dict(fingerprints(create_documents_df(spark, rows)).collect())
    assert (
        sum(
            hamming_distance(simhashes[doc_id], simhashes[~doc_id]) <= 3
            for doc_id in range(100)
        )
        >= 95
    )
    assert all(
        hamming_distance(simhashes[doc_id], simhashes[doc_id + 1]) > 15
        for doc_id in range(99)
    )


@pytest.mark.parametrize("radius, tile", [(3, 2000), (5, 7), (0, 2000)])
def test_search_matches_brute_force(spark, monkeypatch, radius, tile):
    monkeypatch.setattr("stockwright.llm.fingerprints.TILE_FINGERPRINTS", tile)
    rng = random.Random(radius)
    values = [
        to_signed_int64(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 4)))
        )
        for centre in (0, 2**64 - 1, *[rng.getrandbits(64) for _ in range(6)])
        for _ in range(40)
    ]
    pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(values)), 2)
    ]
    result_df = find_near_fingerprint_pairs(
        create_df(spark, FINGERPRINTS_SCHEMA, enumerate([*values, None])), radius
    )
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] <= radius])


def test_neighbour_counts_include_exact_duplicates(spark):
    rows = [(5, 0), (6, 0), (None, 0), (2, 0b111), (1, 0b1111), (9, -1), (8, None)]
    result_df = with_neighbours(
        create_df(spark, FINGERPRINTS_SCHEMA, rows).selectExpr("*", "'old' AS n_links")
    )
    assert_rows_equal(
        result_df.select("doc_id", "class_id", "n_links", "first_near_id"),
        [
            (5, 5, 3, 2),
            (6, 5, 3, 2),
            (None, 5, 3, 2),
            (2, 2, 4, 1),
            (1, 1, 1, 1),
            (9, 9, 0, 9),
            (8, None, None, None),
        ],
    )


def test_sample_corpus_links_duplicates_and_only_similar_documents(spark, small_dir):
    texts = dict(read_stored_rows(small_dir, "documents", "doc_id", "text"))
    rows = similar_fingerprints(spark, small_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.n_links >= list(texts.values()).count(texts[row.doc_id]) - 1
        doc_words, neighbour_words = (
            set(texts[doc_id].lower().split())
            for doc_id in (row.doc_id, row.first_near_id)
        )
        assert len(doc_words & neighbour_words) > len(doc_words) / 2


def test_empty_table(spark):
    assert with_neighbours(fingerprints(create_documents_df(spark, []))).collect() == []
