"""Labelled training examples for classifiers, and size-bounded sampling of them.

Label joins, deduplication and sampling operate on keys only. Only the selected texts are shuffled.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.llm.corpus import document_key
from stockwright.operators.relational import prefilter_by_keys

# Minimum size counted for each sampled text, which also caps the number of rows.
_MIN_EXAMPLE_BYTES = 500


def labelled_keys(docs: DataFrame, labels: DataFrame, label_col: str) -> DataFrame:
    """Return ``key``, ``label`` and ``bytes`` per distinct text labelled 0 or 1 in ``label_col``.

    ``bytes`` is the text size, and ``key`` identifies one document with that text. Duplicates are
    collapsed into one row, labelled 1 if any of them is. Null ids, null texts and other label
    values are ignored.
    """
    max_label = F.max("label").alias("label")
    labels_df = labels.select("doc_id", F.col(label_col).try_cast("int").alias("label"))
    labels_df = (
        labels_df.filter(F.col("label").isin(0, 1)).groupBy("doc_id").agg(max_label)
    )
    keys_df = docs.select(
        "doc_id", document_key().alias("key"), F.octet_length("text").alias("bytes")
    )
    grouped_by_text = (
        keys_df.dropna().join(labels_df, "doc_id").groupBy("key.text_hash", "bytes")
    )
    return grouped_by_text.agg(F.min("key").alias("key"), max_label).drop("text_hash")


def bounded_sample(keys_df: DataFrame, max_bytes: int) -> DataFrame:
    """Sample up to ``max_bytes`` of text from a materialised :func:`labelled_keys` result.

    The sample is pseudo-random and deterministic for the same texts. Texts larger than an eighth of
    ``max_bytes`` are excluded.
    """
    sample_hash = F.xxhash64(F.lit("sample"), "key.text_hash")
    size = F.greatest("bytes", F.lit(_MIN_EXAMPLE_BYTES))
    eligible_df = keys_df.filter(size <= max_bytes // 8)
    sorted_df = eligible_df.select(sample_hash.alias("draw"), size).orderBy("draw")
    candidates = sorted_df.take(max_bytes // _MIN_EXAMPLE_BYTES)
    running_totals = accumulate(size for _, size in candidates)
    selected_hashes = [
        row.draw for row, total in zip(candidates, running_totals) if total <= max_bytes
    ]
    return eligible_df.filter(sample_hash <= max(selected_hashes, default=None))


def with_texts(
    keys_df: DataFrame, docs: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Join ``text`` and ``extra_columns`` to materialised keys, taking each minimum per key."""
    columns = ["text", *extra_columns]
    texts_df = prefilter_by_keys(
        docs.select(document_key().alias("key"), *columns), keys_df.select("key")
    )
    return (
        texts_df.groupBy("key")
        .agg(*[F.min(name).alias(name) for name in columns])
        .join(keys_df, "key")
    )
