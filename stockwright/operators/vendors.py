"""Vendor delivery performance, spend and scoring. Lower is better for all scores."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import clamp, fill_null, fraction_where, total
from stockwright.functions.calendar import month_index, month_start
from stockwright.operators.ranking import compute_exact_quantiles, with_rank
from stockwright.operators.relational import change_over_months, filter_trailing_window
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY, require_columns
from stockwright.sources.scratch import materialize

# Length of the trailing window of purchase orders used to evaluate vendors.
REVIEW_PERIOD_DAYS = 365

# Scores are compared at this precision so that floating-point error does not break ties.
SCORE_DECIMALS = 9

SCORING_INPUT_COLUMNS = [
    "vendor_id",
    "vendor_name",
    "contract_lead_time_days",
    "actual_lead_time_avg",
    "actual_lead_time_std",
    "late_arrival_rate",
    "defect_rate",
]


@dataclass(frozen=True)
class Weights:
    """Weight of each component in a vendor's composite score."""

    overshoot: float = 0.3
    lateness: float = 0.3
    defects: float = 0.3
    variability: float = 0.1


DEFAULT_WEIGHTS = Weights()


def _lead_time_days() -> Column:
    return F.datediff("actual_arrival_date", "po_date")


def _is_late() -> Column:
    return F.col("arrival_status") == "late"


def _ratio_to_contract_lead_time(days: Column) -> Column:
    return F.try_divide(days, "contract_lead_time_days")


def _excess_lead_time_days() -> Column:
    return F.col("actual_lead_time_avg") - F.col("contract_lead_time_days")


def _aggregate_recent_purchase_orders(purchase_orders: DataFrame) -> DataFrame:
    """Aggregate all vendor metrics for the review period in one pass; Spark prunes unused ones."""
    return (
        filter_trailing_window(purchase_orders, "po_date", REVIEW_PERIOD_DAYS)
        .groupBy("vendor_id")
        .agg(
            F.count("*").alias("po_count_365d"),
            F.avg(_lead_time_days()).alias("actual_lead_time_avg"),
            F.stddev_samp(_lead_time_days()).alias("actual_lead_time_std"),
            F.avg("arrival_offset_days").alias("arrival_offset_avg"),
            F.stddev_samp("arrival_offset_days").alias("arrival_offset_std"),
            F.count_if(_is_late()).alias("late_arrivals_count"),
            fraction_where(_is_late()).alias("late_arrival_rate"),
            total("units_ordered").alias("units_ordered_365d"),
            total(F.col("units_ordered") * F.col("unit_cost_at_po")).alias(
                "total_po_cost_365d"
            ),
        )
    )


def vendor_spend(purchase_orders: DataFrame) -> DataFrame:
    """Return trailing-year spend per vendor, including vendors missing from the vendor master."""
    return _aggregate_recent_purchase_orders(purchase_orders).select(
        "vendor_id", "total_po_cost_365d"
    )


def vendor_lead_times(purchase_orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Return trailing-year delivery metrics and contract terms for each vendor in the master."""
    zero_fill_columns = [
        "po_count_365d",
        "late_arrivals_count",
        "late_arrival_rate",
        "units_ordered_365d",
    ]
    contract_columns = [
        "contract_lead_time_days",
        "lead_time_variance_days",
        "defect_rate",
    ]
    return (
        vendors.select("vendor_id", *contract_columns)
        .join(
            _aggregate_recent_purchase_orders(purchase_orders).drop(
                "total_po_cost_365d"
            ),
            "vendor_id",
            "left",
        )
        .fillna(0, zero_fill_columns)
    )


def vendor_scorecard(purchase_orders: DataFrame, vendors: DataFrame) -> DataFrame:
    """Build the vendor mart: delivery metrics, spend, defect cost and score per master vendor.

    The score sums penalty points for lead time overshoot, lateness, defects (capped at 30) and
    variability (capped at 10), and is capped at 100. A null defect rate or contract lead time
    incurs the maximum defect or variability penalty, respectively. Defects are penalised more
    heavily than in the weighted score from :func:`with_scores`.
    """
    penalty_points = (
        30
        * F.greatest(_ratio_to_contract_lead_time(_excess_lead_time_days()), F.lit(0))
        + 30 * fill_null("late_arrival_rate", 0)
        + F.least(1000 * F.col("defect_rate"), F.lit(30))
        + F.least(
            _ratio_to_contract_lead_time(100 * fill_null("actual_lead_time_std", 0)),
            F.lit(10),
        )
    )
    return (
        vendors.join(
            _aggregate_recent_purchase_orders(purchase_orders), "vendor_id", "left"
        )
        .fillna(0, "total_po_cost_365d")
        .select(
            "vendor_id",
            "vendor_name",
            "country",
            "contract_lead_time_days",
            "actual_lead_time_avg",
            "actual_lead_time_std",
            "late_arrival_rate",
            "defect_rate",
            "total_po_cost_365d",
            (F.col("total_po_cost_365d") * F.col("defect_rate")).alias(
                "defect_cost_impact_usd"
            ),
            F.least(penalty_points, F.lit(100)).alias("composite_score"),
        )
    )


def with_scores(
    delivery_metrics: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Add four component scores and their weighted ``composite_score``, each from 0 to 100.

    Vendors with no deliveries are assumed to meet their contract terms. Vendors with a null
    defect rate cannot be scored.
    """
    imputed_df = delivery_metrics.withColumns(
        {
            "actual_lead_time_avg": F.coalesce(
                "actual_lead_time_avg", "contract_lead_time_days"
            ),
            "actual_lead_time_std": fill_null("actual_lead_time_std", 0.0),
            "late_arrival_rate": fill_null("late_arrival_rate", 0.0),
        }
    )
    overshoot = fill_null(
        _ratio_to_contract_lead_time(100 * _excess_lead_time_days()), 0.0
    )
    variability = fill_null(
        _ratio_to_contract_lead_time(100 * F.col("actual_lead_time_std")), 0.0
    )
    components = {
        "score_lead_time_overshoot": (overshoot, weights.overshoot),
        "score_late_arrival": (100 * F.col("late_arrival_rate"), weights.lateness),
        "score_defect": (1000 * F.col("defect_rate"), weights.defects),
        "score_variance": (variability, weights.variability),
    }
    composite_score = sum(
        F.col(name) * weight for name, (_, weight) in components.items()
    )
    return imputed_df.withColumns(
        {name: clamp(score, 0.0, 100.0) for name, (score, _) in components.items()}
    ).withColumn("composite_score", clamp(composite_score, 0.0, 100.0))


def rank_vendors(scores: DataFrame) -> DataFrame:
    """Add ``rank`` by composite score. Ties share a rank, and null scores rank last."""
    rounded_df = scores.withColumn("_score", F.round("composite_score", SCORE_DECIMALS))
    ranked_df = with_rank(rounded_df, "_score", ["vendor_id"], "rank")
    return ranked_df.drop("_score").withColumn("rank", F.col("rank").cast("int"))


def vendor_scores(
    scorecard: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Score and rank vendors. The scorecard must contain all :data:`SCORING_INPUT_COLUMNS`."""
    require_columns(scorecard, SCORING_INPUT_COLUMNS, "the vendor scorecard")
    return rank_vendors(with_scores(scorecard.select(SCORING_INPUT_COLUMNS), weights))


def best_and_worst_vendor(scores: DataFrame) -> DataFrame:
    """Return one row with the lowest- and highest-scoring vendors, breaking ties by lowest ID."""
    rounded_score = F.round("composite_score", SCORE_DECIMALS)
    extremes_df = scores.dropna(subset="composite_score").agg(
        F.min(F.struct(rounded_score, "vendor_id", "composite_score")).alias("best"),
        F.min(F.struct(-rounded_score, "vendor_id", "composite_score")).alias("worst"),
    )
    return extremes_df.selectExpr(
        "best.vendor_id AS best_vendor_id",
        "best.composite_score AS best_score",
        "worst.vendor_id AS worst_vendor_id",
        "worst.composite_score AS worst_score",
    )


def _aggregate_rolling_delivery_metrics(purchase_orders: DataFrame) -> DataFrame:
    """Compute delivery metrics per vendor and ``month`` over the review period at month end.

    Orders are pre-aggregated into exact sums by the range of months they contribute to, so only
    the partial aggregates are exploded by month.
    """
    sum_columns = ["orders", "late", "timed", "days", "squares"]
    days = _lead_time_days().cast("bigint")
    partial_sums_df = (
        purchase_orders.dropna(subset="po_date")
        .groupBy(
            "vendor_id",
            month_index("po_date").alias("first"),
            (month_index(F.date_add("po_date", REVIEW_PERIOD_DAYS)) - 1).alias("last"),
        )
        .agg(
            F.count("*"),
            F.count_if(_is_late()),
            F.count(days),
            F.sum(days),
            F.sum(days * days),
        )
        .toDF("vendor_id", "first", "last", *sum_columns)
    )
    n, days, sum_squares = (F.col(name).cast("decimal(19)") for name in sum_columns[2:])
    variance = F.try_divide((n * sum_squares - days * days).cast("double"), n * (n - 1))
    return (
        partial_sums_df.withColumn("month", F.explode(F.sequence("first", "last")))
        .groupBy("vendor_id", "month")
        .agg(*[F.sum(name).alias(name) for name in sum_columns])
        .withColumns(
            {
                "actual_lead_time_avg": F.try_divide("days", "timed"),
                "actual_lead_time_std": F.sqrt(variance),
                "late_arrival_rate": F.col("late") / F.col("orders"),
            }
        )
    )


def vendor_score_trend(
    purchase_orders: DataFrame, vendors: DataFrame, weights: Weights = DEFAULT_WEIGHTS
) -> DataFrame:
    """Compute the 90th-percentile score and the late arrival rate as of each month end.

    Includes only vendors in the master with orders in that month's review period. All months are
    scored against current contract terms.
    """
    metrics_df = _aggregate_rolling_delivery_metrics(purchase_orders).join(
        vendors, "vendor_id"
    )
    scored_df = with_scores(metrics_df, weights)
    scored_df = materialize(
        scored_df.select("month", "vendor_id", "composite_score", "orders", "late")
    )
    p90_df = compute_exact_quantiles(
        scored_df, ["month"], "composite_score", ["vendor_id"], {"p90_score": 0.9}
    )
    late_rate_df = scored_df.groupBy("month").agg(
        (F.sum("late") / F.sum("orders")).alias("late_rate")
    )
    return (
        purchase_orders.select(month_index("po_date").alias("month"))
        .dropna()
        .distinct()
        .join(p90_df, "month", "left")
        .join(late_rate_df, "month", "left")
        .withColumn("score_month", month_start("month"))
        .select(
            "score_month",
            fill_null("value_count", 0).alias("vendors_scored"),
            "p90_score",
            change_over_months("p90_score", "score_month").alias("p90_change"),
            "late_rate",
        )
    )


def _merge_overdue_intervals(late_orders: DataFrame) -> DataFrame:
    """Return non-overlapping overdue intervals per vendor and SKU-warehouse pair.

    ``since`` and ``through`` are inclusive. A delay fully contained in an earlier one produces an
    empty interval (``through`` < ``since``).
    """
    keys = ["vendor_id", *SKU_WAREHOUSE_KEY]
    preceding_window = (
        Window.partitionBy(keys)
        .orderBy("due")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        late_orders.dropna(subset=SKU_WAREHOUSE_KEY)
        .groupBy(*keys, F.col("expected_arrival_date").alias("due"))
        .agg(F.max("actual_arrival_date").alias("arrived"))
        .select(
            *keys,
            F.greatest("due", F.max("arrived").over(preceding_window)).alias("since"),
            F.date_sub("arrived", 1).alias("through"),
        )
    )


def vendor_delay_impact(purchase_orders: DataFrame, orders: DataFrame) -> DataFrame:
    """Count short-filled customer orders during overdue periods, per vendor with late deliveries.

    Overlapping delays are merged and shortages are aggregated by day before a range join bucketed
    by month. Each order therefore counts once per vendor, and each interval matches at most 31
    rows per month regardless of the SKU-warehouse pair's order volume.
    """
    late_po_df = purchase_orders.filter(F.col("arrival_offset_days") > 0).dropna(
        subset="vendor_id"
    )
    shortfall = F.col("units_ordered") - F.col("units_fulfilled")
    shortages_df = (
        orders.filter(shortfall > 0)
        .groupBy(*SKU_WAREHOUSE_KEY, "order_date")
        .agg(F.count("*").alias("orders"), F.sum(shortfall).alias("units"))
        .withColumn("month", month_index("order_date"))
    )
    # Clip to the order date range so that sentinel dates such as 9999-12-31 don't inflate the explode.
    min_date, max_date = (
        orders.agg(agg_func("order_date")).scalar() for agg_func in (F.min, F.max)
    )
    impact_df = (
        _merge_overdue_intervals(late_po_df)
        .withColumn("since", F.greatest("since", min_date))
        .withColumn("through", F.least("through", max_date))
        .filter(F.col("since") <= F.col("through"))
        .withColumn(
            "month", F.explode(F.sequence(month_index("since"), month_index("through")))
        )
        .join(shortages_df, [*SKU_WAREHOUSE_KEY, "month"])
        .filter(F.col("order_date").between(F.col("since"), F.col("through")))
        .groupBy("vendor_id")
        .agg(
            F.sum("orders").alias("affected_orders"),
            F.sum("units").alias("units_short"),
        )
    )
    return (
        late_po_df.groupBy("vendor_id")
        .agg(F.count("*").alias("late_po_count"))
        .join(impact_df, "vendor_id", "left")
        .fillna(0)
    )


def approx_lead_time_percentiles(
    purchase_orders: DataFrame, vendors: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate p50, p90 and p99 lead times per sourcing country and quarter.

    Uses mergeable quantile sketches with a relative rank error of at most ``1 / accuracy``.
    """
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    return (
        purchase_orders.withColumn("days", _lead_time_days().cast("double"))
        .join(vendors.select("vendor_id", "country"), "vendor_id")
        .filter(F.col("days").isNotNull() & F.col("country").isNotNull())
        .groupBy("country", F.trunc("po_date", "quarter").alias("po_quarter"))
        .agg(
            F.count("*").alias("po_count"),
            F.percentile_approx("days", list(quantiles.values()), accuracy).alias("at"),
        )
        .withColumns({name: F.col("at")[index] for index, name in enumerate(quantiles)})
        .drop("at")
    )
