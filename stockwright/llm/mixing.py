"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the mix in proportion to its weight, capped at a few epochs.
Any shortfall from a small source is redistributed to the others, again by weight. Each source is
then repeated for as many full epochs as fit its target, plus a seeded sample as a partial epoch.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import fill_null, total
from stockwright.llm.corpus import WORD_PATTERN, unique_column_name, with_lookup_struct
from stockwright.operators.ranking import with_rank
from stockwright.sources.scratch import materialize, working_tables

MAX_EPOCHS = 3

# Each source is hashed into this many buckets (the ``lot`` column), and its partial epoch samples
# whole buckets. This bounds the plan size per source and spreads a skewed source over many keys.
_NUM_BUCKETS = 4096


def _source_key() -> Column:
    """Wrap ``source`` in a struct so that it is a null-safe join key."""
    return F.struct(F.col("source").alias("source"))


def round_robin_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights round-robin to the sources in code point order, nulls last."""
    ranked = with_rank(docs.select("source").distinct(), "source", [], "rank")
    cycle_index = (F.col("rank") - 1) % len(cycle)
    weight = F.get(F.lit([float(value) for value in cycle]), cycle_index.cast("int"))
    return ranked.select("source", weight.alias("weight"))


def with_targets(sources: DataFrame, scale: float, max_epochs: int) -> DataFrame:
    """Add ``target`` to a DataFrame with one row per source, with ``weight`` and ``source_size``.

    The targets split ``scale`` times the total size by weight. Each iteration caps the sources
    that exceed ``max_epochs`` and redistributes the remainder, until none exceeds it. If all are
    capped, the mix is smaller than requested. An iteration is a single aggregation, so this scales
    to any number of sources.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = (size * max_epochs).cast("double")
    level, prev_n_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (weight * level >= capacity)
        totals = map(
            total, (size, F.when(is_capped, capacity), F.when(~is_capped, weight))
        )
        corpus_size, capped_size, uncapped_weight, n_capped = sources.agg(
            *totals, F.count_if(is_capped)
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = max(level, (scale * corpus_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _greedy_select(sizes: np.ndarray, budget: float) -> np.ndarray:
    """Select buckets in order to approximate ``budget``, skipping those that no longer fit."""
    selected = np.zeros(len(sizes), bool)
    for bucket, size in enumerate(sizes.tolist()):
        if size <= budget:
            selected[bucket], budget = True, budget - size
    smallest_unselected = np.where(selected, np.inf, sizes).argmin()
    selected[smallest_unselected] |= sizes[smallest_unselected] < 2 * budget
    return selected


def _with_copy_counts(lots: pa.Table) -> pa.Table:
    """Add the number of ``copies`` for each bucket of a single source."""
    lots = lots.sort_by("lot")
    epochs, remainder = divmod(
        lots["target"][0].as_py(), lots["source_size"][0].as_py() or 1
    )
    copies = int(epochs) + _greedy_select(lots["lot_size"].to_numpy(), remainder)
    return lots.append_column("copies", pa.array(copies, pa.int32()))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    *,
    scale: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Add each document's copy count for a mix of ``scale`` times the corpus size.

    ``docs`` needs a ``source``, and ``weights`` has ``source`` and ``weight``. The added columns
    are ``size`` (word count), the source's ``source_size`` and ``target``, ``copies`` (at most
    ``max_epochs``) and ``taken``, the word count across all copies. A source misses its target by
    at most half a bucket. The result depends on ``seed``, but not on row order or partitioning.

    A null source is treated like any other. A source without a positive weight is excluded, and
    one listed twice gets the larger weight. Null texts and texts without words have size 0 and are
    excluded. Duplicate rows each count, and all get the same number of copies. Ids may be null.
    Texts are never truncated. Existing columns with the added names are overwritten, all others
    pass through, and empty input gives an empty result.
    """
    if scale < 0 or max_epochs < 1:
        raise ValueError(
            "the scale must not be negative, and at least one epoch must be allowed"
        )
    sized_docs = docs.withColumn(
        "size", fill_null(F.regexp_count("text", F.lit(WORD_PATTERN)), 0).cast("long")
    )
    bucket = F.pmod(
        F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(_NUM_BUCKETS)
    ).alias("lot")
    source_key = _source_key().alias("origin")

    with working_tables(docs.sparkSession) as keep:
        buckets = keep(
            sized_docs.groupBy(source_key, bucket).agg(F.sum("size").alias("lot_size"))
        )
        sources = (
            buckets.groupBy("origin")
            .agg(F.sum("lot_size").alias("source_size"))
            .join(
                weights.groupBy(source_key).agg(F.max("weight").alias("weight")),
                "origin",
                "left",
            )
            .withColumn("weight", F.greatest("weight", F.lit(0.0)))
        )
        buckets = buckets.join(with_targets(keep(sources), scale, max_epochs), "origin")
        schema = buckets.withColumn("copies", F.lit(0)).schema.toNullable()
        bucket_copies = buckets.groupBy("origin").applyInArrow(
            _with_copy_counts, schema
        )
        plan = materialize(
            bucket_copies.select(
                F.struct("origin", "lot").alias("key"),
                "source_size",
                "target",
                "copies",
            )
        )

    planned, lookup_col = with_lookup_struct(
        sized_docs, F.struct(source_key, bucket), plan
    )
    copies = F.when(F.col("size") > 0, F.col(lookup_col)["copies"]).otherwise(0)
    return planned.withColumns(
        {
            "source_size": F.col(lookup_col)["source_size"],
            "target": F.col(lookup_col)["target"],
            "copies": copies,
            "taken": copies * F.col("size"),
        }
    ).drop(lookup_col)


def explode_epochs(planned: DataFrame) -> DataFrame:
    """Explode the output of :func:`plan_mix` to one row per copy, with a 1-based ``epoch``."""
    selected = planned.filter(F.col("copies") > 0)
    return selected.withColumn("epoch", F.explode(F.sequence(F.lit(1), "copies")))


def mixed(docs: DataFrame, weights: DataFrame, **options: float) -> DataFrame:
    """Apply :func:`plan_mix` and :func:`explode_epochs`, preserving every input column.

    Only ``epoch`` is added, with underscores appended if the documents have a column of that name.
    """
    rows = docs.select("doc_id", "text", "source", F.struct("*").alias("row"))
    epoch = F.col("epoch").alias(unique_column_name(docs, "epoch"))
    return explode_epochs(plan_mix(rows, weights, **options)).select("row.*", epoch)
