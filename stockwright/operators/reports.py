"""Dashboard metrics: aggregations and top-N lists over the marts and decision outputs.

Breakdowns exclude rows with a null class, region, category or country. Top-N lists break ties by
key, so results are deterministic.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import fill_null, total
from stockwright.functions.cover import IMMINENT_RISK
from stockwright.functions.fulfilment import fill_rate, otif_rate
from stockwright.operators.fulfilment import roll_up_otif
from stockwright.operators.ranking import compute_exact_quantiles
from stockwright.operators.relational import (
    list_distinct_values,
    cross_join_summaries,
    filter_by_allowed_values,
    select_top_n,
)
from stockwright.operators.vendors import SCORING_INPUT_COLUMNS, rank_vendors
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY
from stockwright.sources.scratch import materialize

# Allowed values for a column filter; None allows any non-null value.
FilterValues = Collection[str] | None

_REORDER_POINT_COLUMNS = ["reorder_point_optimized", "reorder_point_textbook"]
_OPTIMIZER_COLUMNS = [
    *_REORDER_POINT_COLUMNS,
    "expected_total_cost",
    "cost_savings_vs_textbook",
]
_PRODUCT_COLUMNS = ["sku_name", "category", "abc_class"]

WORKSHEET_COLUMNS = [
    *SKU_WAREHOUSE_KEY,
    *_PRODUCT_COLUMNS,
    "inventory_position",
    "reorder_point_baseline",
    "needs_reorder",
    *_OPTIMIZER_COLUMNS,
]

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _combine_inventory_and_service_kpis(
    signals: DataFrame, service_kpis: DataFrame
) -> DataFrame:
    on_hand_value = F.col("on_hand_value_usd")
    inventory_kpis = signals.agg(
        total(on_hand_value).alias("inventory_value_usd"),
        F.count_if(F.col("stockout_risk_score") >= IMMINENT_RISK).alias(
            "imminent_stockouts"
        ),
        F.count_if("needs_reorder").alias("pairs_needing_reorder"),
        total(F.when(F.col("is_slow_moving"), on_hand_value)).alias(
            "slow_moving_value_usd"
        ),
    )
    first_column, *other_columns = inventory_kpis.columns
    return cross_join_summaries(inventory_kpis, service_kpis).select(
        first_column, *service_kpis.columns, *other_columns
    )


def executive_kpis(signals: DataFrame, otif_lines: DataFrame) -> DataFrame:
    """Return one row with current inventory value and risk, and all-time OTIF and fill rates."""
    service_kpis = otif_lines.agg(
        fill_null(otif_rate(), 0.0).alias("otif_rate"),
        fill_rate("units_shipped", "units_ordered").alias("fill_rate"),
    )
    return _combine_inventory_and_service_kpis(signals, service_kpis)


def executive_kpis_from_marts(signals: DataFrame, otif_mart: DataFrame) -> DataFrame:
    """Compute :func:`executive_kpis` from the OTIF mart, without fill rate as it has no unit counts."""
    overall_rate = F.try_divide(F.sum("otif_count"), F.sum("shipment_count"))
    return _combine_inventory_and_service_kpis(
        signals, otif_mart.agg(fill_null(overall_rate, 0.0).alias("otif_rate"))
    )


def inventory_by_abc(inventory_health: DataFrame) -> DataFrame:
    """Aggregate inventory value and mean stockout risk by ABC class."""
    return (
        filter_by_allowed_values(inventory_health, abc_class=None)
        .groupBy("abc_class")
        .agg(
            F.count("*").alias("pair_count"),
            total("on_hand_value_usd").alias("on_hand_value"),
            F.avg("stockout_risk_score").alias("stockout_risk"),
        )
    )


def filter_options(inventory_health: DataFrame) -> DataFrame:
    """List the regions and ABC classes available as inventory report filters."""
    return list_distinct_values(inventory_health, "region", "abc_class")


def days_of_supply_histogram(
    inventory_health: DataFrame,
    regions: FilterValues = None,
    classes: FilterValues = None,
    bin_days: int = 20,
) -> DataFrame:
    """Count pairs by class and days-of-supply bin. Bin 1 starts at 0 days; bin 0 holds negative stock."""
    bin_index = F.greatest(
        F.floor(F.col("days_of_supply_30d") / bin_days) + 1, F.lit(0)
    )
    return (
        filter_by_allowed_values(inventory_health, region=regions, abc_class=classes)
        .groupBy("abc_class", bin_index.cast("int").alias("bin"))
        .agg(F.count("*").alias("pair_count"))
    )


def risk_heatmap(
    inventory_health: DataFrame,
    regions: FilterValues = None,
    classes: FilterValues = None,
) -> DataFrame:
    """Compute mean stockout risk by region and ABC class."""
    return (
        filter_by_allowed_values(inventory_health, region=regions, abc_class=classes)
        .groupBy("region", "abc_class")
        .agg(
            F.count("*").alias("pair_count"),
            F.avg("stockout_risk_score").alias("mean_risk"),
        )
    )


def top_slow_movers(
    inventory_health: DataFrame,
    regions: FilterValues = None,
    classes: FilterValues = None,
    limit: int = 20,
) -> DataFrame:
    """Return the slow-moving pairs with the highest on-hand value."""
    detail_columns = [
        "warehouse_name",
        "on_hand_units",
        "days_of_supply_30d",
        "on_hand_value_usd",
    ]
    slow_movers = filter_by_allowed_values(
        inventory_health, region=regions, abc_class=classes
    ).filter("is_slow_moving")
    report = slow_movers.select(*SKU_WAREHOUSE_KEY, *_PRODUCT_COLUMNS, *detail_columns)
    return select_top_n(report, limit, F.desc("on_hand_value_usd"), *SKU_WAREHOUSE_KEY)


def otif_monthly_trend(otif: DataFrame, months: int = 12) -> DataFrame:
    """Return the network-wide OTIF rate for the latest months with shipments, oldest first."""
    monthly = roll_up_otif(
        filter_by_allowed_values(otif, ship_month=None), "ship_month"
    )
    return monthly.orderBy(F.desc("ship_month")).limit(months).orderBy("ship_month")


def otif_by_region_month(otif: DataFrame) -> DataFrame:
    """Compute the OTIF rate by region and month."""
    return roll_up_otif(
        filter_by_allowed_values(otif, region=None, ship_month=None),
        "region",
        "ship_month",
    )


def network_kpis(performance: DataFrame) -> DataFrame:
    """Aggregate the warehouse mart into one row. The mean on-time rate weights warehouses equally."""
    return performance.agg(
        total("shipment_count_90d").alias("shipment_count_90d"),
        total("units_shipped_90d").alias("units_shipped_90d"),
        F.avg("on_time_rate_90d").alias("avg_on_time_rate_90d"),
        total("backlog_units_30d").alias("backlog_units_30d"),
    )


def warehouse_ranking(performance: DataFrame) -> DataFrame:
    """Rank warehouses by on-time rate and by backlog, both descending.

    There is one row per warehouse regardless of fact volume, so an unpartitioned window is safe.
    """
    rank_metrics = {
        "on_time_position": "on_time_rate_90d",
        "backlog_position": "backlog_units_30d",
    }
    warehouses = performance.select(
        "warehouse_id", "warehouse_name", "region", *rank_metrics.values()
    )
    return warehouses.withColumns(
        {
            rank_column: F.row_number().over(
                Window.orderBy(F.desc(metric), "warehouse_id")
            )
            for rank_column, metric in rank_metrics.items()
        }
    )


def accuracy_by_category(accuracy: DataFrame) -> DataFrame:
    """Compute unweighted mean forecast errors by category. ``series_count`` counts SKUs, not pairs."""
    return (
        filter_by_allowed_values(accuracy, category=None)
        .groupBy("category")
        .agg(
            F.avg("mape").alias("mape"),
            F.avg("wape").alias("wape"),
            F.count_distinct("sku_id").alias("series_count"),
        )
    )


def worst_forecasts(accuracy: DataFrame, limit: int = 10) -> DataFrame:
    """Return the pairs with the highest weighted forecast error (WAPE)."""
    return select_top_n(
        accuracy.drop("latest_model_run_id"), limit, F.desc("wape"), *SKU_WAREHOUSE_KEY
    )


def replenishment_view(
    reorder_mart: DataFrame, optimized_points: DataFrame
) -> DataFrame:
    """Build the planner's worksheet by left-joining the reorder mart to the optimised points."""
    return reorder_mart.join(optimized_points, SKU_WAREHOUSE_KEY, "left").select(
        WORKSHEET_COLUMNS
    )


def replenishment_kpis(worksheet: DataFrame) -> DataFrame:
    """Return one row with total savings, total expected cost and the number of pairs to reorder."""
    return worksheet.agg(
        total("cost_savings_vs_textbook").alias("total_savings"),
        total("expected_total_cost").alias("total_expected_cost"),
        F.count_if("needs_reorder").alias("pairs_to_reorder"),
    )


def top_reorder_candidates(
    worksheet: DataFrame, classes: FilterValues = None, limit: int = 50
) -> DataFrame:
    """Return the pairs due for a reorder with the largest savings from optimisation."""
    pairs_to_reorder = filter_by_allowed_values(worksheet, abc_class=classes).filter(
        "needs_reorder"
    )
    report = pairs_to_reorder.select(
        *SKU_WAREHOUSE_KEY,
        *_PRODUCT_COLUMNS,
        "inventory_position",
        "reorder_point_textbook",
        "reorder_point_optimized",
        "expected_total_cost",
        "cost_savings_vs_textbook",
    )
    return select_top_n(
        report, limit, F.desc("cost_savings_vs_textbook"), *SKU_WAREHOUSE_KEY
    )


def reorder_points_long(
    worksheet: DataFrame, classes: FilterValues = None
) -> DataFrame:
    """Unpivot to one row per optimised pair and ``method``, with that method's ``reorder_point``."""
    return (
        filter_by_allowed_values(worksheet, abc_class=classes)
        .unpivot(
            [*SKU_WAREHOUSE_KEY, "abc_class"],
            _REORDER_POINT_COLUMNS,
            "method",
            "reorder_point",
        )
        .dropna(subset="reorder_point")
    )


def reorder_point_distribution(reorder_points: DataFrame) -> DataFrame:
    """Compute exact box-plot statistics of :func:`reorder_points_long` by class and method."""
    probabilities = {"min_point": 0.0, **_QUARTILES, "max_point": 1.0}
    # Materialize first: a sort reads its input twice, and the points are expensive to recompute.
    quantiles = compute_exact_quantiles(
        materialize(reorder_points),
        ["abc_class", "method"],
        "reorder_point",
        SKU_WAREHOUSE_KEY,
        probabilities,
    )
    return quantiles.withColumnRenamed("value_count", "pair_count")


def approx_reorder_point_distribution(
    reorder_points: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Approximate :func:`reorder_point_distribution` with quantile sketches, avoiding a sort.

    Quartiles have a relative rank error of at most ``1 / accuracy``; count, min and max are exact.
    """
    quartiles = F.percentile_approx(
        "reorder_point", list(_QUARTILES.values()), accuracy
    )
    return reorder_points.groupBy("abc_class", "method").agg(
        F.count("*").alias("pair_count"),
        F.min("reorder_point").alias("min_point"),
        *[quartiles[index].alias(name) for index, name in enumerate(_QUARTILES)],
        F.max("reorder_point").alias("max_point"),
    )


def vendor_leaderboard(scorecard: DataFrame, scores: DataFrame | None) -> DataFrame:
    """Return ranked vendor scores with country, spend and defect cost.

    If ``scores`` is ``None`` or empty, fall back to ranking the scorecard by its own score.
    """
    cost_columns = ["total_po_cost_365d", "defect_cost_impact_usd"]
    if scores is None or scores.isEmpty():
        leaderboard = rank_vendors(scorecard)
    else:
        vendor_details = scorecard.select("vendor_id", "country", *cost_columns)
        leaderboard = scores.join(vendor_details, "vendor_id", "left")
    vendor_id, vendor_name, *delivery_columns = SCORING_INPUT_COLUMNS
    return leaderboard.select(
        "rank",
        vendor_id,
        vendor_name,
        "country",
        *delivery_columns,
        "composite_score",
        *cost_columns,
    )


def vendors_by_country(scored_vendors: DataFrame) -> DataFrame:
    """Compute the unweighted mean vendor late rate and score by sourcing country."""
    return (
        filter_by_allowed_values(scored_vendors, country=None)
        .groupBy("country")
        .agg(
            F.count("*").alias("vendors"),
            F.avg("late_arrival_rate").alias("avg_late_rate"),
            F.avg("composite_score").alias("avg_score"),
        )
    )
