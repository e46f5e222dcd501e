"""Table-level profiling statistics for checking that source extracts are realistic."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import null_as_false, fraction_where
from stockwright.operators.ranking import with_rank
from stockwright.operators.relational import union_by_name

# The SQL predicate that each data profile measure must satisfy to be considered plausible.
PLAUSIBILITY_RULES = {
    "delivered_after_shipped": "measured > 0.99",
    "late_shipments": "measured > 0.05",
    "partial_orders": "measured > 0.05 AND measured < 0.50",
    "demand_span_days": "measured >= 700",
}

# Sketches of 2^14 hashes estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def data_profile(
    shipments: DataFrame, orders: DataFrame, demand: DataFrame
) -> DataFrame:
    """Return one row per measure in :data:`PLAUSIBILITY_RULES`, with its value and ``passed`` flag."""
    fulfilled = F.col("units_fulfilled")
    summaries = [
        shipments.agg(
            fraction_where(F.col("transit_days") >= 0).alias("delivered_after_shipped"),
            fraction_where(F.col("delivery_offset_days") > 0).alias("late_shipments"),
        ),
        orders.agg(
            fraction_where(
                (fulfilled > 0) & (fulfilled < F.col("units_ordered"))
            ).alias("partial_orders")
        ),
        demand.selectExpr(
            "double(datediff(max(demand_date), min(demand_date))) demand_span_days"
        ),
    ]
    pass_condition = " OR ".join(
        f"measure_name = {name!r} AND {rule}"
        for name, rule in PLAUSIBILITY_RULES.items()
    )
    return union_by_name(
        summary.unpivot([], summary.columns, "measure_name", "measured")
        for summary in summaries
    ).withColumn("passed", null_as_false(F.expr(pass_condition)))


def lead_time_variability_correlation(
    purchase_orders: DataFrame, vendors: DataFrame, threshold: float = 0.2
) -> DataFrame:
    """Return one row with the Spearman correlation of contract lead time and arrival offset stddev."""
    offset_stddevs = purchase_orders.groupBy("vendor_id").agg(
        F.round(F.stddev_samp("arrival_offset_days"), 9).alias("spread")
    )
    ranked = vendors.select("vendor_id", "contract_lead_time_days").join(
        offset_stddevs, "vendor_id"
    )
    ranked = ranked.dropna()
    for value_column, rank_column in (
        ("contract_lead_time_days", "x"),
        ("spread", "y"),
    ):
        ranked = with_rank(
            ranked, value_column, ["vendor_id"], rank_column, average_ties=True
        )
    # The built-in corr fails under ANSI mode when either column is constant.
    spearman = F.try_divide(
        F.covar_pop("x", "y"), F.sqrt(F.var_pop("x") * F.var_pop("y"))
    )
    return ranked.agg(
        F.count("*").alias("vendor_count"), spearman.alias("spearman")
    ).withColumn("passed", null_as_false(F.col("spearman") > threshold))


def weekly_swing(demand: DataFrame, skus: DataFrame) -> DataFrame:
    """Compute the relative range of mean demand across weekdays, for seasonal and other SKUs."""
    seasonality_flags = skus.select(
        "sku_id", F.col("is_seasonal").alias("seasonality_flag")
    ).dropna()
    weekday_means = (
        demand.filter(F.col("units_demanded").isNotNull())
        .groupBy("sku_id", F.weekday("demand_date").alias("weekday"))
        .agg(F.sum("units_demanded").alias("units"), F.count("*").alias("postings"))
        .join(seasonality_flags, "sku_id")
        .groupBy("seasonality_flag", "weekday")
        .agg((F.sum("units") / F.sum("postings")).alias("mean"))
    )
    return weekday_means.groupBy("seasonality_flag").agg(
        F.min("mean").alias("min_weekday_mean"),
        F.max("mean").alias("max_weekday_mean"),
        F.try_divide(F.max("mean") - F.min("mean"), F.avg("mean")).alias("swing"),
    )


def holiday_lift(
    demand: DataFrame, peak_days: Collection[date] | None = None, threshold: float = 1.2
) -> DataFrame:
    """Return one row with the mean demand per record on peak days relative to an average day.

    ``peak_days`` defaults to the last day of Q3 and Black Friday of every year.
    """
    day = F.col("demand_date")
    month_day = 100 * F.month(day) + F.day(day)
    is_peak = (month_day == 930) | month_day.between(1123, 1129) & (
        F.dayname(day) == "Fri"
    )
    peak_day_mean = F.when(
        is_peak if peak_days is None else day.isin(list(peak_days)), F.col("mean")
    )
    return (
        demand.groupBy("demand_date")
        .agg(F.avg("units_demanded").alias("mean"))
        .agg(
            F.count(peak_day_mean).alias("holiday_days"),
            F.avg(peak_day_mean).alias("holiday_mean"),
            F.avg("mean").alias("overall_mean"),
        )
        .withColumn("lift", F.try_divide("holiday_mean", "overall_mean"))
        .withColumn("passed", null_as_false(F.col("lift") > threshold))
    )


def estimate_active_skus(demand: DataFrame) -> DataFrame:
    """Compute units sold and the approximate distinct count of SKUs sold per month and warehouse.

    Rows with a null warehouse are network-wide rollups. They merge the per-warehouse sketches, so
    demand is scanned once and only sketches are shuffled. Theta sketches are used because their
    merged estimate depends only on the set of SKUs, not on the order or number of records.
    """
    month = F.col("demand_month")
    warehouse = F.col("warehouse_id")
    return (
        demand.filter(F.col("units_demanded") > 0)
        .groupBy(warehouse, F.trunc("demand_date", "month").alias("demand_month"))
        .agg(
            F.sum("units_demanded").alias("units"),
            # Hash the ID first, because the sketch ignores empty strings.
            F.theta_sketch_agg(F.xxhash64("sku_id"), _HLL_PRECISION_BITS).alias("skus"),
        )
        .groupingSets([[month, warehouse], [month]], month, warehouse)
        .agg(
            F.sum("units").alias("units"),
            F.theta_sketch_estimate(
                F.theta_union_agg("skus", _HLL_PRECISION_BITS)
            ).alias("active_skus"),
        )
    )
