"""Tests for deduplicating labelled examples and sampling them within a size limit."""

from stockwright.llm.examples import bounded_sample, labelled_keys, with_texts
from tests.llm.samples import create_documents_df, generate_text
from tests.support import assert_rows_equal, create_df


def test_deduplicates_texts_and_drops_invalid_labels(spark):
    rows = [(1, "a"), (2, "a"), (3, ""), (3, ""), (4, None), (None, "b"), (5, "c")]
    label_rows = [(1, 0), (2, 1), (3, 0), (3, None), (4, 1), (None, 1), (5, 2), (6, 1)]
    docs_df = create_documents_df(spark, rows)
    labels_df = create_df(spark, "doc_id bigint, toxic int", label_rows)
    examples_df = with_texts(labelled_keys(docs_df, labels_df, "toxic"), docs_df)
    assert_rows_equal(examples_df.select("text", "label"), [("a", 1), ("", 0)])


def test_sample_nearly_fills_size_limit_regardless_of_row_order(spark):
    docs_df = create_documents_df(
        spark,
        [(n, generate_text(100 + n, n)) for n in range(300)] + [(300, "x" * 30_000)],
    )
    keys_df = labelled_keys(
        docs_df, docs_df.selectExpr("doc_id", "1 AS quality"), "quality"
    )
    sample_df = bounded_sample(keys_df, 50_000)
    assert (
        47_000
        < sum(len(row.text) for row in with_texts(sample_df, docs_df).collect())
        <= 50_000
    )
    assert_rows_equal(bounded_sample(keys_df.repartition(5), 50_000), sample_df)
    assert (
        bounded_sample(keys_df, 10**6).count() == 301
        and bounded_sample(keys_df, 10).count() == 0
    )
