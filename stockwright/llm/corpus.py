"""Helpers for reading document tables, building document keys and joining results back."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import null_as_false
from stockwright.operators import relational
from stockwright.session import apply_tuning_defaults
from stockwright.sources.extracts import source_path
from stockwright.sources.schemas import require_columns

# The columns that each input table must have.
REQUIRED_COLUMNS = {
    "documents": ("doc_id", "text"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id",),
}

# A word is a run of any characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of salt buckets per join key in a salted join.
NUM_SALTS = 1024


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all columns of ``<table>.parquet``, raising an error if a required one is missing."""
    apply_tuning_defaults(spark)
    df = spark.read.parquet(source_path(data_dir, table))
    require_columns(df, REQUIRED_COLUMNS[table], table)
    return df


def is_held_out() -> Column:
    """Flag the 25% of documents held out from model training. Null ids are never held out."""
    return null_as_false(F.crc32(F.col("doc_id").cast("string")) % 4 == 2)


def document_key() -> Column:
    """Return a document key that tolerates duplicate and null ids. Sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        F.col("doc_id").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def text_hash_key() -> Column:
    """Return a 128-bit hash of ``text``, shared by all exact duplicates of a document."""
    return F.struct(
        F.xxhash64("text").alias("high"), F.xxhash64(F.lit(1), "text").alias("low")
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_lookup_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` on its ``key`` column, adding the match as a struct, or null.

    Returns the joined DataFrame and the struct's column name, which collides with no input column.
    Struct keys match even on null fields. A plain join lets Spark split a skewed key across tasks.
    """
    struct_col = unique_column_name(df, "looked_up")
    key_col = unique_column_name(df, "lookup_key")
    packed_df = lookup_df.select(
        F.col("key").alias(key_col), F.struct(*lookup_df.drop("key").columns)
    )
    joined_df = df.withColumn(key_col, key).join(
        packed_df.toDF(key_col, struct_col), key_col, "left"
    )
    return joined_df.drop(key_col), struct_col


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a materialised table of ids and numbers has few enough rows to broadcast."""
    return df.count() <= relational.MAX_BROADCAST_KEYS


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    spread_by: str = "node",
) -> DataFrame:
    """Join a materialised table of ids and numbers without sending a skewed key to one task.

    A small ``lookup_df`` is broadcast. Otherwise ``df`` is salted on ``spread_by``, which should
    vary within a key. Each lookup row is replicated only to the salts that occur with its key, so a
    rare key costs one copy.
    """
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), key, how)
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(spread_by), F.lit(NUM_SALTS)))
    replicated_df = salted_df.select(key, "salt").distinct().join(lookup_df, key)
    return salted_df.join(replicated_df, [key, "salt"], how).drop("salt")
