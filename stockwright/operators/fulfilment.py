"""Order fulfilment metrics: on-time in-full (OTIF), shipping speed and backlog."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import (
    clamp,
    null_as_false,
    fill_null,
    positive_ratio,
    fraction_where,
    total,
)
from stockwright.functions.fulfilment import fill_rate, otif_status
from stockwright.operators.relational import (
    prefilter_by_keys,
    prefilter_sorted_by_keys,
    filter_trailing_window,
)
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY

# Maps each shipment count column to the OTIF status it counts.
STATUS_COUNTS = {
    "otif_count": "on_time_in_full",
    "late_only_count": "late_only",
    "short_only_count": "short_only",
    "late_and_short_count": "late_and_short",
}
_ADDITIVE_COLUMNS = ["shipment_count", *STATUS_COUNTS, "units_shipped", "units_ordered"]

# Target OTIF and fill rate for each ABC class.
SERVICE_GOALS = {"A": 0.95, "B": 0.90, "C": 0.90}

# Inclusive (min, max) order age in days for each backlog bucket.
BACKLOG_AGE_BUCKETS = ((0, 6), (7, 13), (14, 29))


def _build_order_lookup(orders: DataFrame, value_column: str) -> DataFrame:
    """Select ``order_id`` and one value column, with a sort-merge join hint.

    These columns compress so well that Spark would otherwise broadcast millions of rows.
    """
    return orders.select("order_id", value_column).hint("merge")


def build_otif_lines(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``ship_month``, the order's ``units_ordered`` and ``otif_status`` to every shipment.

    Shipments are evaluated individually, so every part of a split order counts as short. A shipment
    with no matching order is treated as in full. Orders that never shipped are excluded.
    """
    return (
        shipments.join(_build_order_lookup(orders, "units_ordered"), "order_id", "left")
        .withColumns(
            {
                "units_ordered": F.coalesce("units_ordered", "units_shipped"),
                "ship_month": F.trunc("shipped_date", "month"),
            }
        )
        .withColumn(
            "otif_status",
            otif_status(
                "promised_date", "delivered_date", "units_ordered", "units_shipped"
            ),
        )
    )


def build_batch_otif_lines(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Build OTIF lines for a batch, prefiltering orders so a small batch avoids a full shuffle."""
    return build_otif_lines(
        shipments, prefilter_sorted_by_keys(orders, shipments.select("order_id"))
    )


def _aggregate_otif_counts(
    lines: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute additive counts and unit totals per group, which can be rolled up after a join."""
    status = F.col("otif_status")
    return lines.groupBy(*keys).agg(
        F.count("*").alias("shipment_count"),
        *[
            F.count_if(status == value).alias(name)
            for name, value in STATUS_COUNTS.items()
        ],
        F.sum("units_shipped").alias("units_shipped"),
        F.sum("units_ordered").alias("units_ordered"),
        *extra_aggs,
    )


def _merge_otif_counts(
    counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in _ADDITIVE_COLUMNS], *extra_aggs
    )


def _otif_rate() -> Column:
    return (F.col("otif_count") / F.col("shipment_count")).alias("otif_rate")


def otif_summary(
    lines: DataFrame,
    skus: DataFrame,
    warehouses: DataFrame,
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Build the OTIF mart: status counts and service rates by warehouse, category and month.

    Lines are pre-aggregated by SKU, warehouse and month before the category join, to avoid skew
    from best-selling SKUs. Columns listed in ``greatest`` are aggregated to each group's maximum.
    """
    max_aggs = [F.max(name).alias(name) for name in greatest]
    by_pair = _aggregate_otif_counts(
        lines, [*SKU_WAREHOUSE_KEY, "ship_month"], *max_aggs
    )
    by_category = _merge_otif_counts(
        by_pair.join(skus.select("sku_id", "category"), "sku_id", "left"),
        ["warehouse_id", "category", "ship_month"],
        *max_aggs,
    )
    return by_category.join(warehouses, "warehouse_id", "left").select(
        "warehouse_id",
        "warehouse_name",
        "region",
        "category",
        "ship_month",
        "shipment_count",
        *STATUS_COUNTS,
        _otif_rate(),
        F.try_divide("units_shipped", "units_ordered").alias("fill_rate"),
        *greatest,
    )


def aggregate_otif_by_warehouse_month(lines: DataFrame) -> DataFrame:
    """Compute the shipment count, OTIF count and OTIF rate per warehouse and month."""
    keys = ["warehouse_id", "ship_month"]
    return _aggregate_otif_counts(lines, keys).select(
        *keys, "shipment_count", "otif_count", _otif_rate()
    )


def roll_up_otif(otif: DataFrame, *keys: str) -> DataFrame:
    """Roll up OTIF counts to a coarser grain, weighting the rate by shipment count."""
    return (
        otif.groupBy(*keys)
        .agg(*[F.sum(name).alias(name) for name in ("shipment_count", "otif_count")])
        .select("*", _otif_rate())
    )


def service_attainment(
    lines: DataFrame, skus: DataFrame, goals: Mapping[str, float] = SERVICE_GOALS
) -> DataFrame:
    """Compute OTIF and fill rate per ABC class in ``goals``, and flag whether each meets its goal."""
    goal_map = F.create_map(*[F.lit(item) for entry in goals.items() for item in entry])
    sku_classes = skus.select("sku_id", "abc_class").filter(
        F.col("abc_class").isin(*goals)
    )
    target = F.col("target_rate")
    return (
        _merge_otif_counts(
            _aggregate_otif_counts(lines, ["sku_id"]).join(sku_classes, "sku_id"),
            ["abc_class"],
        )
        .select(
            "abc_class",
            "shipment_count",
            _otif_rate(),
            positive_ratio("units_shipped", "units_ordered").alias("fill_rate"),
            goal_map[F.col("abc_class")].alias("target_rate"),
        )
        .withColumns(
            {
                "meets_otif": null_as_false(F.col("otif_rate") >= target),
                "meets_fill": null_as_false(F.col("fill_rate") >= target),
            }
        )
    )


def order_otif_by_segment(orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Compute order-level OTIF and fill rate per customer segment and order month.

    Unlike the OTIF mart, this evaluates whole orders: on-time shipments of a split order are summed,
    unshipped orders fail OTIF, and over-shipped units do not offset shortfalls on other orders.
    Orders with zero or negative quantities are excluded.
    """
    ordered = F.col("units_ordered")
    shipped = F.col("units_shipped")
    by_order = shipments.groupBy("order_id").agg(
        F.count("*").alias("parts"),
        F.sum(shipped).alias("units_shipped"),
        F.sum(F.when(F.col("delivery_offset_days") <= 0, shipped)).alias(
            "units_on_time"
        ),
    )
    is_otif = F.col("units_on_time") >= ordered
    return (
        orders.filter(ordered > 0)
        .join(by_order, "order_id", "left")
        .groupBy(
            "customer_segment", F.trunc("order_date", "month").alias("order_month")
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("parts").isNull()).alias("unshipped_orders"),
            F.count_if(F.col("parts") > 1).alias("split_orders"),
            F.count_if(is_otif).alias("otif_orders"),
            fraction_where(is_otif).alias("otif_rate"),
            fill_rate(clamp(fill_null(shipped, 0), 0, ordered), ordered).alias(
                "fill_rate"
            ),
        )
    )


def shipping_speed(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute volume, speed and on-time rate per warehouse over the last 90 days of shipments.

    Only shipments with a matching order are included. Orders without a recent shipment are filtered
    out before the shuffle.
    """
    recent_shipments = filter_trailing_window(shipments, "shipped_date", 90)
    shipped_orders = prefilter_by_keys(orders, recent_shipments.select("order_id"))
    return (
        recent_shipments.join(
            _build_order_lookup(shipped_orders, "order_date"), "order_id"
        )
        .groupBy("warehouse_id")
        .agg(
            F.count("*").alias("shipment_count_90d"),
            total("units_shipped").alias("units_shipped_90d"),
            F.avg(F.datediff("shipped_date", "order_date")).alias(
                "avg_order_to_ship_days"
            ),
            F.avg("transit_days").alias("avg_transit_days"),
            fraction_where(F.col("delivery_offset_days") <= 0).alias(
                "on_time_rate_90d"
            ),
        )
    )


def _filter_backlog_orders(orders: DataFrame, days: int) -> DataFrame:
    """Return incomplete orders from the last ``days`` days, with ``age`` and ``units_short``."""
    return (
        filter_trailing_window(orders, "order_date", days)
        .filter(F.col("fulfillment_status") != "complete")
        .withColumn("units_short", F.col("units_ordered") - F.col("units_fulfilled"))
    )


def order_backlog(orders: DataFrame) -> DataFrame:
    """Count incomplete orders and their unfulfilled units per warehouse over the last 30 days."""
    return (
        _filter_backlog_orders(orders, 30)
        .groupBy("warehouse_id")
        .agg(
            F.count("*").alias("backlog_count_30d"),
            total("units_short").alias("backlog_units_30d"),
        )
    )


def backlog_aging(
    orders: DataFrame, buckets: Sequence[tuple[int, int]] = BACKLOG_AGE_BUCKETS
) -> DataFrame:
    """Aggregate the backlog by warehouse and order age bucket."""
    bucket = F.coalesce(
        *[
            F.when(F.col("age").between(low, high), f"{low}-{high}")
            for low, high in buckets
        ]
    )
    return (
        _filter_backlog_orders(orders, days=max(high for _, high in buckets) + 1)
        .groupBy("warehouse_id", bucket.alias("age_bucket"))
        .agg(
            F.count("*").alias("backlog_count"),
            total("units_short").alias("backlog_units"),
        )
    )


def warehouse_performance(
    shipments: DataFrame, orders: DataFrame, warehouses: DataFrame
) -> DataFrame:
    """Build the warehouse mart with one row per warehouse in ``warehouses``.

    Warehouses with no activity get zero counts and rates, and null averages.
    """
    zero_fill_columns = [
        "shipment_count_90d",
        "units_shipped_90d",
        "on_time_rate_90d",
        "backlog_count_30d",
        "backlog_units_30d",
    ]
    return (
        warehouses.select("warehouse_id", "warehouse_name", "region", "capacity_units")
        .join(shipping_speed(shipments, orders), "warehouse_id", "left")
        .join(order_backlog(orders), "warehouse_id", "left")
        .fillna(0, zero_fill_columns)
    )
