"""Tests for line deduplication, checked against a brute-force pairwise comparison."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockwright.llm import line_dedup
from stockwright.llm.edit_distance import (
    SKETCH_BITS_PER_EDIT,
    bigram_sketch,
    is_within_edit_distance,
)
from stockwright.llm.line_dedup import SimilarityRule, dedup_lines, drop_repeated_lines
from stockwright.llm.queries import deduplicated_lines
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table


def edit_distance(first, second):
    row = list(range(len(second) + 1))
    for i, first_char in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, second_char in enumerate(second):
            row.append(
                min(
                    prev_row[j] + (first_char != second_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(line, num_edits, rng):
    """Return the line with random character insertions, deletions and substitutions."""
    for _ in range(num_edits):
        position = rng.randrange(len(line) + 1)
        inserted, num_deleted = rng.choice([("x", 0), ("", 1), ("é", 1), ("𝄞", 1)])
        line = line[:position] + inserted + line[position + num_deleted :]
    return line


def are_similar(line, other, rule):
    max_edits = min(rule.max_edits, min(len(line), len(other)) // rule.chars_per_edit)
    return (Counter(line) - Counter(other)).total() <= max_edits and edit_distance(
        line, other
    ) <= max_edits


def brute_force_line_dedup(texts, rule):
    seen, results = [], []
    for text in texts:
        retained_lines, counts = [], Counter()
        for line in text.split("\n"):
            if not line.strip():
                status = "blank"
            elif line in seen:
                status = "repeated"
            else:
                is_near_duplicate = any(
                    are_similar(line, other, rule) for other in seen
                )
                status = "similar" if is_near_duplicate else "unique"
                seen.append(line)
            counts[status] += 1
            retained_lines += [line] * (status in ("blank", "unique"))
        line_stats = (
            counts.total(),
            counts["repeated"],
            counts["similar"],
            counts["unique"],
        )
        results.append(("\n".join(retained_lines), *line_stats))
    return results


def generate_texts_with_edited_lines(lengths, num_variants, seed):
    rng = random.Random(seed)
    base_lines = [generate_text(40, length)[:length] for length in lengths] + [
        "ab" * 24
    ]
    lines = [
        apply_random_edits(base, rng.randint(0, 4), rng)
        for base in base_lines
        for _ in range(num_variants)
    ]
    rng.shuffle(lines)
    return ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]


@settings(max_examples=1500, deadline=None)
@given(st.text("abé", max_size=14), st.text("abé", max_size=14), st.integers(0, 6))
def test_banded_distance_matches_full_levenshtein(first, second, limit):
    distance = edit_distance(first, second)
    assert is_within_edit_distance(first, second, limit) == (distance <= limit)
    assert (
        bigram_sketch(first) ^ bigram_sketch(second)
    ).bit_count() <= SKETCH_BITS_PER_EDIT * distance


def test_banded_distance_on_long_lines():
    rng = random.Random(1)
    for seed in range(40):
        line = generate_text(25, seed)
        edited_line = apply_random_edits(line, rng.randint(1, 40), rng)
        distance = edit_distance(line, edited_line)
        assert is_within_edit_distance(line, edited_line, distance)
        assert distance == 0 or not is_within_edit_distance(
            line, edited_line, distance - 1
        )


def test_query_matches_brute_force_on_lines_of_1_to_40_characters(spark, tmp_path):
    texts = generate_texts_with_edited_lines(range(1, 41), 12, seed=0)
    table = create_arrow_table("doc_id bigint, text string", enumerate(texts))
    pq.write_table(table, tmp_path / "documents.parquet")
    result_rows = deduplicated_lines(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(row)[1:] for row in result_rows] == brute_force_line_dedup(
        texts, SimilarityRule()
    )
    assert sum(row.n_similar for row in result_rows) > 100


@pytest.mark.parametrize(
    "rule, tile_chars",
    [
        (SimilarityRule(), 2_000_000),
        (SimilarityRule(2, 2), 3000),
        (SimilarityRule(4, 7), 1000),
    ],
)
def test_matches_brute_force_with_and_without_bucket_tiling(
    spark, monkeypatch, rule, tile_chars
):
    monkeypatch.setattr("stockwright.llm.line_dedup.TILE_CHARS", tile_chars)
    monkeypatch.setattr(
        "stockwright.operators.relational.MAX_BROADCAST_KEYS", tile_chars // 1000
    )
    lengths = [
        1,
        2,
        4,
        7,
        9,
        10,
        15,
        16,
        20,
        21,
        29,
        31,
        32,
        35,
        47,
        48,
        63,
        64,
        65,
        80,
        128,
    ]
    texts = generate_texts_with_edited_lines(lengths, 12, rule.max_edits)
    result_rows = (
        dedup_lines(create_documents_df(spark, enumerate(texts)), rule)
        .orderBy("doc_id")
        .collect()
    )
    assert [tuple(row)[1:] for row in result_rows] == brute_force_line_dedup(
        texts, rule
    )
    assert sum(row.n_similar for row in result_rows) > 50


def test_deduplicates_short_lines_and_keeps_documents_with_a_unique_line(spark):
    texts = ["Home\nyes\nRead more…", "Home\nno\nRead more!", "Home\n \nyes", "\n"]
    result_rows = (
        drop_repeated_lines(create_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert result_rows == [(0, texts[0]), (1, "no"), (3, "\n")]


def test_shared_prefix_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    cell_row_counts = []
    original_verified = line_dedup._verified

    def spy_verified(cells_df, *args):
        cell_row_counts.append(cells_df.count())
        return original_verified(cells_df, *args)

    monkeypatch.setattr(line_dedup, "_verified", spy_verified)
    monkeypatch.setattr(line_dedup, "TILE_CHARS", 20_000)
    prefix = "This item was sent to you by one of our readers: "
    rng = random.Random(1)
    lines = [prefix + generate_text(20, seed)[:55] for seed in range(3000)]
    near_duplicates = [
        apply_random_edits(line, rng.randint(1, 3), rng) for line in lines[:200]
    ]

    result_df = drop_repeated_lines(
        create_documents_df(spark, enumerate(lines + near_duplicates))
    )
    assert sorted(row.doc_id for row in result_df.collect()) == list(range(len(lines)))
    # Each line is assigned to one cell for each of its six blocking keys. Comparing all pairs of
    # tiles would need 160 for each.
    within_tile_count, rare_segment_count = cell_row_counts
    assert within_tile_count <= 6 * len(
        lines + near_duplicates
    ) and rare_segment_count < len(lines)


@pytest.mark.parametrize("limits", [(-1, 10), (3, 1)])
def test_rejects_rules_unsupported_by_index(limits):
    with pytest.raises(ValueError, match="edits"):
        SimilarityRule(*limits)


def test_edge_case_rows(spark):
    line = generate_text(12, "a")
    other_line = generate_text(12, "b")
    long_line = generate_text(60_000, "long")
    rows = [
        (None, f"{line}\nonly in the one without id"),
        (5, f"{line}\n\nok\n{line}"),
        (6, None),
        (7, ""),
        (8, other_line),
        (8, other_line),
        (9, f"ok\n{other_line}!"),
        (10, long_line),
        (11, f"{long_line[:9000]}?{long_line[9000:]}\nthe end of it"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows).selectExpr("*", "-1L AS n_chars")
    )
    result_df = drop_repeated_lines(docs_df)
    result_rows = result_df.collect()
    assert result_df.dtypes == docs_df.dtypes
    assert Counter((row.doc_id, row.text) for row in result_rows) == Counter(
        [
            (None, "only in the one without id"),
            (5, f"{line}\n\nok"),
            *rows[2:6],
            (10, long_line),
            (11, "the end of it"),
        ]
    )
    assert all(
        row.n_chars == (None if row.text is None else len(row.text))
        for row in result_rows
    )
    assert_columns_preserved(result_rows)


def test_empty_table(spark):
    assert dedup_lines(create_documents_df(spark, [])).collect() == []
