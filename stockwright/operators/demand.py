"""Trailing demand metrics and daily time series per SKU-warehouse pair.

Demand is by far the largest table. Every operator here starts with an aggregation that Spark
partially applies within each input split, so a pair with millions of records reaches the shuffle
as at most one row per day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ColumnOrName, fill_null, total
from stockwright.operators.relational import (
    get_latest_date,
    select_top_n,
    filter_trailing_window,
)
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY

# A pair is active if it has a record within this many days of the latest demand date.
ACTIVE_DAYS = 90
HOLDOUT_DAYS = 30
MIN_TRAINING_DAYS = 30

# Up to this many SKUs are pushed down to the scan as an IN list, which is much faster than a join.
_MAX_IN_LIST_SKUS = 500

# Days packed into each shuffled row when building a series. One row per day is about twice as slow.
_BLOCK_DAYS = 16


def _aggregate_trailing_demand(
    demand: DataFrame, window_days: Sequence[int], start: Column
) -> DataFrame:
    """Compute sums and means per window in one pass; ``start`` is the day before the longest one."""

    def units_in_window(days: int) -> Column:
        return F.when(F.col("age") < days, F.col("units_demanded"))

    return (
        demand.withColumn("age", max(window_days) - F.datediff("demand_date", start))
        .groupBy(SKU_WAREHOUSE_KEY)
        .agg(
            *[
                total(units_in_window(days)).alias(f"units_{days}d")
                for days in window_days
            ],
            fill_null(F.stddev_samp(units_in_window(90)), 0.0).alias("units_std_90d"),
        )
        .select(
            *SKU_WAREHOUSE_KEY,
            *[f"units_{days}d" for days in window_days],
            *[
                (F.col(f"units_{n}d") / n).alias(f"avg_daily_demand_{n}d")
                for n in window_days
            ],
            "units_std_90d",
        )
    )


def compute_trailing_demand(demand: DataFrame) -> DataFrame:
    """Compute each pair's demand over the table's last 30, 90 and 365 days; inactive pairs get 0.

    Daily means divide by the full window length, so missing days lower them. ``units_std_90d`` is
    the standard deviation of individual records and ignores missing days.
    """
    start = get_latest_date(demand, "demand_date", minus_days=365)
    metrics = _aggregate_trailing_demand(demand, (30, 90, 365), start)
    return metrics.select(
        *SKU_WAREHOUSE_KEY,
        F.date_add(start, 365).alias("max_demand_date"),
        *metrics.columns[len(SKU_WAREHOUSE_KEY) :],
    )


def compute_recent_demand(
    demand: DataFrame, window_days: Sequence[int] = (30, 90)
) -> DataFrame:
    """Compute the :func:`compute_trailing_demand` metrics without scanning older records.

    The 90-day window is always included along with ``window_days``. Pairs with no recent records
    are omitted; :func:`with_trailing_demand` fills their metrics with zeros.
    """
    window_days = sorted({*window_days, 90})
    start = get_latest_date(demand, "demand_date", minus_days=max(window_days))
    return _aggregate_trailing_demand(
        demand.filter(F.col("demand_date") > start), window_days, start
    )


def with_trailing_demand(pairs: DataFrame, trailing_demand: DataFrame) -> DataFrame:
    """Add each pair's trailing demand metrics, defaulting to 0 for unmatched pairs."""
    metric_columns = [
        name for name in trailing_demand.columns if name.startswith(("units_", "avg_"))
    ]
    return pairs.join(trailing_demand, SKU_WAREHOUSE_KEY, "left").fillna(
        0, metric_columns
    )


def select_top_series(demand: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` active pairs by recent demand volume, to prioritize for forecasting."""
    volumes = (
        filter_trailing_window(demand, "demand_date", ACTIVE_DAYS + 1)
        .groupBy(SKU_WAREHOUSE_KEY)
        .agg(total("units_demanded").alias("recent_units"))
    )
    return select_top_n(volumes, count, F.desc("recent_units"), *SKU_WAREHOUSE_KEY)


def aggregate_daily_demand(demand: DataFrame) -> DataFrame:
    """Sum demand per pair and day with records; ``units_demanded`` is null if all values are null."""
    return demand.groupBy(*SKU_WAREHOUSE_KEY, "demand_date").agg(
        F.sum("units_demanded").alias("units_demanded")
    )


def aggregate_weekly_demand(demand: DataFrame) -> DataFrame:
    """Count records and sum units per pair and week. Weeks start on Monday."""
    return demand.groupBy(
        *SKU_WAREHOUSE_KEY, F.trunc("demand_date", "week").alias("week_start")
    ).agg(F.count("*").alias("posting_count"), total("units_demanded").alias("units"))


def _aggregate_day_blocks(demand: DataFrame, pairs: DataFrame | None) -> DataFrame:
    """Aggregate demand per pair and ``block`` of consecutive days, optionally only for ``pairs``.

    ``units`` holds each day's sum, or null, and ``posted`` is a bitmask of the days with records.
    If ``pairs`` is small enough, Spark applies the filter during the scan instead of afterwards.
    """
    if pairs is not None:
        sku_ids = [
            sku_id for (sku_id,) in pairs.select("sku_id").take(_MAX_IN_LIST_SKUS + 1)
        ]
        if len(sku_ids) <= _MAX_IN_LIST_SKUS:
            demand = demand.filter(F.col("sku_id").isin(sku_ids))
    epoch_day = F.unix_date("demand_date")
    slot = F.col("slot")
    slot_sums = ", ".join(
        f"sum(units_demanded) FILTER (WHERE slot = {n})" for n in range(_BLOCK_DAYS)
    )
    blocks = (
        demand.withColumn("slot", F.pmod(epoch_day, _BLOCK_DAYS))
        .groupBy(*SKU_WAREHOUSE_KEY, (epoch_day - slot).alias("block"))
        .agg(
            F.min("demand_date").alias("first_date"),
            F.max("demand_date").alias("last_date"),
            F.expr("bit_or(shiftleft(1, slot))").alias("posted"),
            F.expr(f"array({slot_sums})").alias("units"),
        )
    )
    return (
        blocks
        if pairs is None
        else blocks.join(
            pairs.select(SKU_WAREHOUSE_KEY), SKU_WAREHOUSE_KEY, "left_semi"
        )
    )


def recent_history(
    demand: DataFrame, pairs: DataFrame | None = None, days: int = 120
) -> DataFrame:
    """Return :func:`aggregate_daily_demand` for the latest ``days`` dates of each (given) pair."""
    latest_first_window = Window.partitionBy(SKU_WAREHOUSE_KEY).orderBy(F.desc("block"))
    newer_date_count = F.sum(F.bit_count("posted")).over(
        latest_first_window
    ) - F.bit_count("posted")
    shifted_mask = F.expr("shiftright(posted, slot)")
    return (
        _aggregate_day_blocks(demand, pairs)
        .withColumn("wanted", days - newer_date_count)
        .filter(F.col("wanted") > 0)
        .select("*", F.posexplode("units").alias("slot", "units_demanded"))
        .filter(
            (shifted_mask % 2 == 1) & (F.bit_count(shifted_mask) <= F.col("wanted"))
        )
        .selectExpr(
            *SKU_WAREHOUSE_KEY,
            "date_from_unix_date(block + slot) AS demand_date",
            "units_demanded",
        )
    )


def build_demand_arrays(
    demand: DataFrame,
    pairs: DataFrame | None = None,
    dealt_by: Sequence[str] = SKU_WAREHOUSE_KEY,
) -> DataFrame:
    """Return each pair's daily demand as a zero-filled array, optionally only for ``pairs``.

    ``units`` has one value for each of the ``days`` from the pair's ``first_date`` through its
    ``last_date``, so its length is bounded by the date range. The result is partitioned by the
    ``dealt_by`` columns, so a later join on them does not shuffle the arrays again.
    """
    zero_filled = ", ".join(
        f"coalesce(units[{slot}], 0)" for slot in range(_BLOCK_DAYS)
    )
    collected_blocks = (
        _aggregate_day_blocks(demand, pairs)
        .withColumn("units", F.expr(f"array({zero_filled})"))
        .repartition(*dealt_by)
        .groupBy(SKU_WAREHOUSE_KEY)
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sequence(F.min("block"), F.max("block"), F.lit(_BLOCK_DAYS)).alias(
                "blocks"
            ),
            F.map_from_entries(F.collect_list(F.struct("block", "units"))).alias(
                "by_block"
            ),
        )
    )
    zero_block = F.array_repeat(F.lit(0).cast("bigint"), _BLOCK_DAYS)
    filled_blocks = F.transform(
        "blocks", lambda block: F.coalesce(F.col("by_block")[block], zero_block)
    )
    start_offset = F.unix_date("first_date") - F.col("blocks")[0]
    days = F.datediff("last_date", "first_date") + 1
    units = F.slice(F.flatten(filled_blocks), start_offset + 1, days).alias("units")
    return collected_blocks.select(
        *SKU_WAREHOUSE_KEY, "first_date", "last_date", days.alias("days"), units
    )


def daily_series(
    demand: DataFrame,
    pairs: DataFrame | None = None,
    dealt_by: Sequence[str] = SKU_WAREHOUSE_KEY,
) -> DataFrame:
    """Return the :func:`build_demand_arrays` series, zero-padded through the table's latest date.

    ``days`` is the length of ``units``, and ``idle_days`` is the number of zeros appended.
    """
    idle_days = F.datediff(get_latest_date(demand, "demand_date"), "last_date")
    zero_padding = F.array_repeat(F.lit(0).cast("bigint"), idle_days)
    return build_demand_arrays(demand, pairs, dealt_by).select(
        *SKU_WAREHOUSE_KEY,
        "first_date",
        (F.col("days") + idle_days).alias("days"),
        idle_days.alias("idle_days"),
        F.concat("units", zero_padding).alias("units"),
    )


def units_between(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Slice the ``units`` of a :func:`build_demand_arrays` row to an inclusive date range."""
    start_offset = F.greatest(F.datediff(start_date, "first_date"), F.lit(0))
    length = F.datediff(end_date, "first_date") + 1 - start_offset
    return F.slice("units", start_offset + 1, F.greatest(length, F.lit(0)))


def build_dense_daily_series(
    demand: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return each pair's demand ``y`` for every date ``ds`` from its first to the table's latest.

    ``segment`` is ``holdout`` for the last ``holdout_days`` and ``train`` before that. If too few
    training days would remain, the whole series is labeled ``too_short``.
    """
    training_days = F.col("days") - holdout_days
    segment = (
        F.when(training_days < MIN_TRAINING_DAYS, "too_short")
        .when(F.col("day") < training_days, "train")
        .otherwise("holdout")
    )
    return (
        daily_series(demand)
        .select(
            *SKU_WAREHOUSE_KEY,
            "first_date",
            "days",
            F.posexplode_outer("units").alias("day", "y"),
        )
        .select(
            *SKU_WAREHOUSE_KEY,
            F.date_add("first_date", "day").alias("ds"),
            "y",
            segment.alias("segment"),
        )
    )


def build_dense_weekly_series(demand: DataFrame) -> DataFrame:
    """Sum :func:`build_dense_daily_series` by week starting Monday; partial weeks have ``days`` < 7."""
    return (
        build_dense_daily_series(demand)
        .groupBy(*SKU_WAREHOUSE_KEY, F.trunc("ds", "week").alias("week_start"))
        .agg(F.count("*").alias("days"), F.sum("y").alias("units"))
    )
