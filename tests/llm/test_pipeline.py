"""Tests that each pipeline stage drops the bad documents it targets and keeps clean ones."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stockwright.llm.corpus import read_table
from stockwright.llm.near_dedup import drop_near_duplicates
from stockwright.sources.scratch import materialize
from tests.llm.samples import (
    assert_columns_preserved,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_arrow_table

FOOTER = "This line stands at the foot of many documents."
BENCHMARK_ITEM = generate_text(12, "item")
LINES = [generate_text(60, f"line {i}") for i in range(12)]
EDITED_LINES = [f"{line} changed" if i % 3 else line for i, line in enumerate(LINES)]

# All texts are synthetic; "grumbo" is a placeholder for abusive language.
CLEAN_DOCS = {doc_id: f"{generate_text(80, doc_id)}\n{FOOTER}" for doc_id in range(100)}
EDGE_CASE_DOCS = {
    100: None,
    101: "",
    None: generate_text(80, "no id"),
    102: "\n".join(LINES),
    103: "ok",
}
BAD_DOCS_BY_STAGE = {
    "toxicity": {
        n: f"{generate_text(40, n)} grumbo {generate_text(40, -n)} grumbo\n{FOOTER}"
        for n in range(200, 220)
    },
    "line_dedup": {300: CLEAN_DOCS[1], 301: f"x{CLEAN_DOCS[2]}"},
    "near_dedup": {
        400: f"some more words {CLEAN_DOCS[3]}",
        401: "\n".join(EDITED_LINES),
        402: "\n".join([*LINES, "One more line, and the only one left."]),
    },
    "decontamination": {500: f"{generate_text(40, 500)} {BENCHMARK_ITEM.upper()}"},
}
CORPUS_ROWS = [
    row
    for docs in (CLEAN_DOCS, EDGE_CASE_DOCS, *BAD_DOCS_BY_STAGE.values())
    for row in docs.items()
]


def write_corpus(corpus_dir, rows):
    tables = {
        "documents": create_arrow_table(
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            [
                (n, text, None, ["a", "b", None][(n or 0) % 3], len(text or ""))
                for n, text in rows
            ],
        ),
        "labels": create_arrow_table(
            "doc_id bigint, toxic int",
            [(n, int(n in BAD_DOCS_BY_STAGE["toxicity"])) for n, _ in CORPUS_ROWS],
        ),
        "benchmark": create_arrow_table(
            "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table if rows else table[:0], corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_each_stage_drops_only_its_target_documents(spark, tmp_path):
    rows = [*CORPUS_ROWS, (600, generate_text(100_000, "long"))]
    corpus_dir = write_corpus(tmp_path, [*rows, rows[5]])
    docs_df = input_df = with_conflicting_columns(
        read_table(spark, corpus_dir, "documents")
    )
    expected_ids = {doc_id for doc_id, _ in rows}
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        expected_ids -= BAD_DOCS_BY_STAGE[name].keys()
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == expected_ids

    filtered_rows = docs_df.collect()
    assert len(filtered_rows) == len(expected_ids)
    assert [row.doc_id for row in filtered_rows if FOOTER in (row.text or "")] == [0]

    conflicting_cols = ["taken", "size", "target", "copies", "epoch"]
    mixed_rows = mix_stage(
        spark,
        docs_df.withColumns(dict.fromkeys(conflicting_cols, F.lit("own"))),
        corpus_dir,
    ).collect()
    assert_columns_preserved(mixed_rows)
    assert {row[name] for row in mixed_rows for name in conflicting_cols} == {"own"}
    assert {row.epoch_ for row in mixed_rows} == {1, 2, 3}
    assert rows[-1] in {(row.doc_id, row.text) for row in mixed_rows}


def test_end_to_end_run_mixes_clean_documents_by_weight(spark, tmp_path):
    mixed_rows = corpus_pipeline.run(
        spark, write_corpus(tmp_path, CORPUS_ROWS)
    ).collect()
    assert {
        row.doc_id for row in mixed_rows
    } <= CLEAN_DOCS.keys() | EDGE_CASE_DOCS.keys()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
    shares = {
        source: count / word_counts.total() for source, count in word_counts.items()
    }
    assert shares == pytest.approx({"a": 5 / 8, "b": 2 / 8, None: 1 / 8}, abs=0.02)


def test_line_dedup_does_not_mask_near_duplicates_in_sample_corpus(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    line_deduped_df = materialize(
        corpus_pipeline.remove_repeated_lines(spark, docs_df, sample_dir)
    )
    fully_deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, line_deduped_df, sample_dir
    )
    line_deduped_ids, fully_deduped_ids, near_deduped_ids = (
        {row.doc_id for row in df.select("doc_id").collect()}
        for df in (line_deduped_df, fully_deduped_df, drop_near_duplicates(docs_df))
    )
    assert fully_deduped_ids == line_deduped_ids & near_deduped_ids != line_deduped_ids


def test_near_dedup_uses_input_text_when_ids_collide_with_stored_corpus(
    spark, tmp_path
):
    corpus_dir = write_corpus(tmp_path, CORPUS_ROWS)
    rows = [(102, generate_text(50, "one")), (401, generate_text(50, "other"))]
    deduped_df = corpus_pipeline.remove_near_duplicates(
        spark, create_documents_df(spark, rows), corpus_dir
    )
    assert sorted(deduped_df.collect()) == rows


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
