"""Exact ranks and quantiles that avoid moving a whole table or group into a single task.

Unpartitioned windows and Spark's exact ``percentile`` both have that bottleneck. These operators
use a distributed sort instead. The row key is part of the sort order, so even a heavily skewed
value is spread across many tasks. The sort runs eagerly.
"""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ColumnOrName
from stockwright.sources.scratch import materialize


def _with_global_row_number(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based global row number, ``_position``, and the sort's partition ID, ``_block``."""
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    # IDs are consecutive within a partition, so one row per partition is enough to get its offset.
    partition_stats = sorted(
        sorted_df.groupBy("_block").agg(F.min("_position"), F.count("*")).collect()
    )
    start_positions = accumulate((size for _, _, size in partition_stats), initial=1)
    offsets = {
        partition_id: start - first_id
        for (partition_id, first_id, _), start in zip(partition_stats, start_positions)
    }
    offset_array = F.lit(
        [
            offsets.get(partition_id, 0)
            for partition_id in range(max(offsets, default=0) + 1)
        ]
    )
    return sorted_df.withColumn(
        "_position", F.col("_position") + F.get(offset_array, "_block")
    )


def with_rank(
    df: DataFrame,
    value_column: str,
    key_columns: Sequence[str],
    rank_column: str,
    *,
    average_ties: bool = False
) -> DataFrame:
    """Add each row's ascending rank by ``value_column``, with nulls tied for last.

    Ties get their minimum rank (1, 1, 3) or, with ``average_ties``, their mean rank (1.5, 1.5, 3).
    ``key_columns`` must uniquely identify a row.
    """
    numbered = _with_global_row_number(
        df, [F.asc_nulls_last(value_column), *key_columns]
    )
    numbered = numbered.withColumn("_run", F.struct("_block", value_column))
    run_bounds = numbered.groupBy("_run").agg(
        F.min("_position").alias("first"), F.max("_position").alias("last")
    )
    tie_window = Window.partitionBy(F.col("_run")[value_column])
    min_rank = F.min("first").over(tie_window)
    max_rank = F.max("last").over(tie_window)
    ranks = run_bounds.select(
        "_run",
        ((min_rank + max_rank) / 2 if average_ties else min_rank).alias(rank_column),
    )
    return numbered.join(ranks, "_run").drop("_run", "_block", "_position")


def compute_exact_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    value_column: str,
    key_columns: Sequence[str],
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return ``value_count`` and one linearly interpolated quantile per named probability, by group.

    Null values are ignored. ``key_columns`` must uniquely identify a row within its group.
    """
    non_null_values = df.select(*group_columns, value_column, *key_columns).filter(
        F.col(value_column).isNotNull()
    )
    numbered = _with_global_row_number(
        non_null_values, [*group_columns, value_column, *key_columns]
    )
    group_stats = numbered.groupBy(*group_columns).agg(
        F.min("_position").alias("_start"), F.count("*").alias("value_count")
    )
    quantile_indices = {
        name: (F.col("value_count") - 1) * probability
        for name, probability in probabilities.items()
    }
    adjacent_indices = F.array(
        *[
            round_fn(index)
            for index in quantile_indices.values()
            for round_fn in (F.floor, F.ceil)
        ]
    )
    adjacent_values = (
        group_stats.withColumn("_index", F.explode(F.array_distinct(adjacent_indices)))
        .withColumn("_position", F.col("_start") + F.col("_index"))
        .join(numbered.select("_position", value_column), "_position")
        .groupBy(*group_columns, "value_count")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("_index", value_column))).alias(
                "_at"
            )
        )
    )
    quantiles = {}
    for name, index in quantile_indices.items():
        lower = F.col("_at")[F.floor(index)]
        upper = F.col("_at")[F.ceil(index)]
        quantiles[name] = lower + (upper - lower) * (index % 1)
    return adjacent_values.withColumns(quantiles).drop("_at")
