"""Ranked lexical search: exact BM25 top-k retrieval over a sharded inverted index.

The index is a table with one row per document shard, built within the input partitions, so neither
texts nor postings are shuffled and frequent terms do not become hot keys. Length statistics and
term weights are corpus-wide, which makes scores comparable across shards. Each task runs Block-Max
MaxScore over its shards with one heap per query, and Spark merges the heaps.

Scores are integers, so they do not depend on sharding or summation order. For ``N`` documents with
``L`` terms in total, a term with document frequency ``df`` has weight
``floor(1000 ln((2N + 2) / (2 df + 1)))``. For term frequency ``tf`` in a document of ``n`` terms, it
is multiplied by ``10**9 tf // (1000 tf + k1_tenths (100 - b_percent + b_percent n N // L))``.
"""

from collections.abc import Iterator
from itertools import groupby, pairwise
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from stockwright.functions.arithmetic import total
from stockwright.llm.max_score import TopKRanking
from stockwright.llm.postings import SHARD_SCHEMA, Shard, build_shard
from stockwright.llm.words import (
    SPLIT_AT_PUNCTUATION,
    lengths_to_offsets,
    slice_by_size,
    split_words,
    iter_utf8_batches,
    encode_utf8,
)
from stockwright.operators.relational import prefilter_by_keys
from stockwright.sources.scratch import Materializer, materialize, working_tables

DEFAULT_TOP_K = 10

# Maximum text size per shard; a longer document gets its own shard. Each index file holds only a
# few shards, since a reader may load all of its rows at once.
SHARD_BYTES = 8 << 20
_SHARDS_PER_FILE = 4

# Approximate size of the weighted terms in a query block. A single block is broadcast; multiple
# blocks use a salted join, with about _SHARDS_PER_LANE shards per salt value (``lane``).
QUERY_BLOCK_BYTES = 2 << 20
_SHARDS_PER_LANE = 16

# Each query's heaps are first merged into this many, so no task receives one from every other task.
_MERGE_FAN_IN = 32

_TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def build_index(docs: DataFrame, k1_tenths: int = 8, b_percent: int = 90) -> DataFrame:
    """Eagerly index ``doc_id`` and ``text``. The index can be stored and reused across searches.

    Text is split on ASCII punctuation and whitespace, and A-Z are lowercased. ``k1_tenths``
    controls term frequency saturation and ``b_percent`` controls document length normalization.

    Null texts and texts without terms are skipped, and long texts are never truncated. All
    remaining rows are indexed as separate documents, including duplicates and rows with null ids.
    Other columns are ignored, and empty input produces an empty index.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError("k1 must not be negative, and b must be from 0 to 100 percent")

    @F.arrow_udf("long")
    def count_terms(texts: pa.Array) -> pa.Array:
        tokenized = (
            split_words(batch, SPLIT_AT_PUNCTUATION)
            for batch in iter_utf8_batches(texts)
        )
        return pa.array(
            np.concatenate([np.diff(words.text_bounds) for words in tokenized])
        )

    lengths = docs.select(count_terms("text").alias("length"))
    n_documents, n_terms = lengths.agg(
        F.count_if(F.col("length") > 0), total("length")
    ).first()

    def compute_length_norm(length: int) -> int:
        return k1_tenths * (
            100 - b_percent + b_percent * length * n_documents // n_terms
        )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in slice_by_size(batch["text"], shard_bytes):
                doc_ids, texts = batch[shard_slice].sort_by("doc_id").columns
                yield build_shard(doc_ids, encode_utf8(texts), compute_length_norm)

    shard_bytes = SHARD_BYTES
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    shards = texts.mapInArrow(build_shards, from_arrow_schema(SHARD_SCHEMA))
    return materialize(
        shards.where(F.size("doc_ids") > 0), rows_per_file=_SHARDS_PER_FILE
    )


def _compute_query_term_weights(
    index: DataFrame,
    queries: DataFrame,
    n_documents: int,
    materialize_temp: Materializer,
) -> DataFrame:
    """Return each distinct (``item_id``, ``term``) with its IDF ``weight``, where it is positive."""
    lowercased = F.translate("text", ascii_uppercase, ascii_lowercase)
    terms = F.explode(F.regexp_extract_all(lowercased, F.lit(_TERM_PATTERN), 0)).alias(
        "term"
    )
    query_terms = materialize_temp(queries.select("item_id", terms).distinct())
    doc_freqs = index.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    idf = F.log((2.0 * n_documents + 2) / (2 * F.sum("holders") + 1))
    weights = prefilter_by_keys(
        doc_freqs, query_terms.select("term").distinct()
    ).groupBy("term")
    weights = weights.agg(F.floor(1000 * idf).alias("weight")).where(
        F.col("weight") > 0
    )
    return materialize_temp(query_terms.join(weights, "term"))


def _pair_shards_with_query_blocks(
    index: DataFrame, n_shards: int, term_weights: DataFrame
) -> DataFrame:
    """Return the cross product of each ``shard`` with each ``block`` of ``queries``."""
    row_bytes = F.octet_length(F.concat_ws("", "item_id", "term")) + 16
    n_blocks = (
        ceil(term_weights.agg(total(row_bytes)).first()[0] / QUERY_BLOCK_BYTES) or 1
    )
    blocks = (
        term_weights.groupBy("item_id")
        .agg(F.collect_list(F.struct("term", "weight")).alias("terms"))
        .groupBy(F.pmod(F.hash("item_id"), F.lit(n_blocks)).alias("block"))
        .agg(F.collect_list(F.struct("item_id", "terms")).alias("queries"))
    )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    shards = index.select(F.struct("*").alias("shard")).withColumn(
        "block", explode_range(n_blocks)
    )
    if n_blocks == 1:
        return shards.join(F.broadcast(blocks), "block")
    n_salts = ceil(n_shards / _SHARDS_PER_LANE)
    shards = shards.withColumn("lane", F.pmod(F.hash("shard.doc_ids"), F.lit(n_salts)))
    blocks = blocks.withColumn("lane", explode_range(n_salts))
    return shards.join(blocks.hint("merge"), ["block", "lane"])


def _search_shard(
    shard: Shard, queries: pa.StructArray, rankings: list[TopKRanking]
) -> None:
    terms, weights = queries.field("terms").flatten().flatten()
    # Build the hash table from the query terms only, not from the shard's full vocabulary.
    matched_ids = pc.indices_nonzero(pc.is_in(shard.terms, terms)).cast(pa.int64())
    term_ids = (
        matched_ids.take(pc.index_in(terms, shard.terms.take(matched_ids)))
        .fill_null(-1)
        .to_numpy()
    )
    weights = weights.to_numpy()
    shard.prepare(matched_ids.to_numpy())
    offsets = lengths_to_offsets(queries.field("terms").value_lengths().to_numpy())
    for ranking, (start, end) in zip(rankings, pairwise(offsets)):
        present = start + np.flatnonzero(term_ids[start:end] >= 0)
        ranking.search(shard, term_ids[present], weights[present])


def _collect_local_top_k(shard_blocks: DataFrame, top_k: int) -> DataFrame:
    """Return the top-k documents per task and query. Consecutive rows of a block share heaps."""

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_struct_array())
        for _, block_rows in groupby(rows, lambda row: row["block"].as_py()):
            rankings = []
            for row in block_rows:
                queries = row["queries"].values
                rankings = rankings or [TopKRanking(top_k) for _ in queries]
                _search_shard(Shard(row["shard"]), queries, rankings)
            hits = [
                (i, *hit)
                for i, ranking in enumerate(rankings)
                for hit in ranking.best()
            ]
            if hits:
                query_indices, *columns = (
                    pa.array(column, pa.int64()) for column in zip(*hits)
                )
                item_ids = queries.field("item_id").take(query_indices)
                yield pa.record_batch(
                    [item_ids, *columns], ["item_id", "doc_id", "score"]
                )

    id_type = shard_blocks.schema["queries"].dataType.elementType["item_id"].dataType
    schema = (
        StructType().add("item_id", id_type).add("doc_id", "long").add("score", "long")
    )
    return shard_blocks.mapInArrow(search_shards, schema)


def _select_top_k(hits: DataFrame, top_k: int, *partition_cols: Column) -> DataFrame:
    sort_order = F.desc("score"), F.asc_nulls_last("doc_id")
    window = Window.partitionBy("item_id", *partition_cols).orderBy(*sort_order)
    return hits.withColumn("rank", F.row_number().over(window)).where(
        F.col("rank") <= top_k
    )


def search(
    index: DataFrame, queries: DataFrame, top_k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return the ``top_k`` documents per query as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``index`` comes from :func:`build_index`. ``queries`` has ``item_id`` and ``text`` and may be of
    any size; other columns are ignored. Each query term counts once, regardless of text length.
    Only positive scores are ranked, starting at 1, with ties broken by ascending id, nulls last.

    Rows with the same ``item_id``, including null, are merged into one query. A query with no terms
    or a null text returns no rows. If either table is empty, the result is empty.
    """
    if top_k < 1:
        raise ValueError("at least one document must be asked for")
    n_shards, n_documents = index.agg(F.count("*"), total(F.size("doc_ids"))).first()
    with working_tables(index.sparkSession) as materialize_temp:
        term_weights = _compute_query_term_weights(
            index, queries, n_documents, materialize_temp
        )
        hits = _collect_local_top_k(
            _pair_shards_with_query_blocks(index, n_shards, term_weights), top_k
        )
        merged = _select_top_k(
            _select_top_k(hits, top_k, F.pmod(F.hash("doc_id"), F.lit(_MERGE_FAN_IN))),
            top_k,
        )
        return materialize(merged.select("item_id", "rank", "doc_id", "score"))
