"""SimHash fingerprints (Charikar, 2002) and near-duplicate search by Hamming distance.

Uses only built-in Spark functions, so everything runs in generated code on the JVM.
"""

from collections.abc import Sequence
from functools import reduce
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ColumnOrName, column, fill_null
from stockwright.llm.corpus import unique_column_name
from stockwright.sources.scratch import materialize

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3

# Matches a word, or a single character of an overlong token (e.g. in text without spaces).
_WORD_PATTERN = r"(?<!\S)\S{1,24}+(?!\S)|\S"

# Number of bit blocks in each table's key. At radius 3 this gives 20 tables with 32-bit keys.
_KEY_BLOCKS = 3

# Approximate tile size used to split up the fingerprints that share a join key.
TILE_FINGERPRINTS = 2000


def fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each document's ``keys`` and the 64-bit SimHash ``fingerprint`` of its ``text``.

    Terms are lowercase shingles of ``shingle_words`` words; a shorter text is a single term. Tokens
    longer than 24 characters are split into one word per character. Each term occurrence adds its
    weight to the bits set in its hash and subtracts it from the others. The weight is the term's
    byte length, since longer terms are rarer. A bit is set if its sum is positive, so a tie gives
    0. The fingerprint depends only on the text, which is never truncated.

    Null texts and texts without words get fingerprint 0. Rows with the same keys and text are
    deduplicated, and keys may be null. Other columns are ignored. Empty input gives empty output.
    """
    words = F.regexp_extract_all(
        F.lower(fill_null("text", "")), F.lit(_WORD_PATTERN), 0
    )
    hash_col, words_col, pos_col = (
        unique_column_name(docs, name) for name in ("hash", "words", "place")
    )
    tokenized_df = docs.select(
        *keys, F.xxhash64("text").alias(hash_col), words.alias(words_col)
    )
    positions = F.sequence(
        F.lit(0), F.greatest(F.size(words_col) - shingle_words, F.lit(0))
    )
    term_words = [
        F.get(words_col, F.col(pos_col) + offset) for offset in range(shingle_words)
    ]
    term = F.concat_ws(" ", *term_words)
    terms_df = tokenized_df.withColumn(pos_col, F.explode(positions)).select(
        *keys,
        hash_col,
        F.xxhash64(term).alias("term_hash"),
        F.octet_length(term).cast("long").alias("term_weight"),
    )
    bit_sums_df = terms_df.groupBy(*keys, hash_col).agg(
        *[
            F.expr(
                f"sum((2 * getbit(term_hash, {bit}) - 1) * term_weight) AS votes_{bit}"
            )
            for bit in range(BITS)
        ]
    )
    bits = [
        F.expr(f"if(votes_{bit} > 0, shiftleft(1L, {bit}), 0L)") for bit in range(BITS)
    ]
    return bit_sums_df.select(
        *keys, reduce(Column.bitwiseOR, bits).alias("fingerprint")
    )


def hamming_distance(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the number of bits that differ between two fingerprints."""
    return F.bit_count(column(first).bitwiseXOR(column(second)))


def fingerprint_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the fraction of matching bits in two fingerprints (about 0.5 for unrelated texts)."""
    return 1 - hamming_distance(first, second) / BITS


def _table_masks(radius: int) -> list[int]:
    """Return one signed 64-bit mask per table, selecting the leading blocks of its permutation."""
    n_blocks = radius + _KEY_BLOCKS
    bounds = [1 << BITS * block // n_blocks for block in range(n_blocks + 1)]
    block_masks = [upper - lower for lower, upper in pairwise(bounds)]
    masks = [sum(key_blocks) for key_blocks in combinations(block_masks, _KEY_BLOCKS)]
    return [mask - (mask >> BITS - 1 << BITS) for mask in masks]


def find_near_fingerprint_pairs(
    fingerprints_df: DataFrame, radius: int = RADIUS
) -> DataFrame:
    """Return one row per pair of distinct ``fingerprint`` values within ``radius`` bits.

    The output columns are ``low``, ``high`` and ``distance``. Follows Manku et al. (2007): when
    split into ``radius + 3`` blocks, such a pair matches in at least three, so it collides in the
    table keyed by those blocks. Fingerprints are deduplicated first, and comparisons for skewed
    keys are spread across tasks. Nulls are ignored.
    """
    if not 0 <= radius <= 10:
        raise ValueError("the radius must be from 0 to 10 bits")
    masks = [F.lit(mask).cast("long") for mask in _table_masks(radius)]
    table_keys = F.array(*[F.col("fingerprint").bitwiseAND(mask) for mask in masks])
    distinct_df = fingerprints_df.select("fingerprint").dropna().distinct()
    entries_df = distinct_df.select(
        "fingerprint", F.posexplode(table_keys).alias("table", "key")
    )
    shared_keys_df = (
        entries_df.groupBy("table", "key").count().filter(F.col("count") > 1)
    )
    candidates_df = materialize(entries_df.join(shared_keys_df, ["table", "key"]))

    n_tiles = F.ceil(F.col("count") / TILE_FINGERPRINTS)

    def tile_side(side: str, other_side: str) -> DataFrame:
        return candidates_df.select(
            "table",
            "key",
            F.col("fingerprint").alias(side),
            (F.pmod(F.xxhash64("fingerprint"), n_tiles) + 1).alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(1), n_tiles)).alias(f"{other_side}_tile"),
        )

    pairs_df = tile_side("low", "high").join(
        tile_side("high", "low"), ["table", "key", "low_tile", "high_tile"]
    )
    diff_bits = F.col("low").bitwiseXOR(F.col("high"))
    distance = hamming_distance("low", "high")
    first_table = (
        F.array_position(F.array(*[diff_bits.bitwiseAND(mask) for mask in masks]), 0)
        - 1
    )
    return pairs_df.filter(
        (F.col("low") < F.col("high"))
        & (distance <= radius)
        & (F.col("table") == first_table)
    ).select("low", "high", distance.alias("distance"))


def with_neighbours(fingerprints_df: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add near-duplicate statistics to rows with ``doc_id`` and ``fingerprint`` columns.

    ``class_id`` is the smallest id with the same fingerprint, ``n_links`` counts the other rows
    within ``radius`` bits, and ``first_near_id`` is the smallest id among those and the row itself.
    Rows with null ids are counted but ignored when picking the smallest id, and a null fingerprint
    gives nulls. ``fingerprints_df`` is scanned several times, so pass a materialized DataFrame.
    """
    classes_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("rows")
    )
    edges_df = find_near_fingerprint_pairs(fingerprints_df, radius).selectExpr(
        "stack(2, low, high, high, low)"
    )
    neighbours_df = edges_df.toDF("centre", "fingerprint").join(
        classes_df, "fingerprint"
    )
    self_edges_df = classes_df.withColumn("centre", F.col("fingerprint"))
    summary_df = (
        self_edges_df.unionByName(neighbours_df)
        .groupBy("centre")
        .agg(
            F.min(F.when(F.col("centre") == F.col("fingerprint"), F.col("id"))).alias(
                "class_id"
            ),
            (F.sum("rows") - 1).alias("n_links"),
            F.min("id").alias("first_near_id"),
        )
    )
    summary_df = summary_df.withColumnRenamed("centre", "fingerprint")
    return fingerprints_df.drop(*summary_df.columns[1:]).join(
        summary_df, "fingerprint", "left"
    )
