"""Staging layer: row-level casts and derived columns that prepare raw tables for the operators.

Timestamps that represent a day are cast to dates without a time zone shift, and NaN is replaced
with null so it cannot propagate into sums. Duplicate and invalid rows are retained so the data
quality checks can report them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.fulfilment import arrival_status, fulfillment_status

# SKU of the dummy row that planning tools write to avoid an empty forecast file.
PLACEHOLDER_SKU = "__placeholder__"


def _cast_to_dates(*columns: str) -> dict[str, Column]:
    return {name: F.to_date(name) for name in columns}


def _nan_to_null(*columns: str) -> dict[str, Column]:
    return {name: F.expr(f"nanvl({name}, NULL)") for name in columns}


def stage_skus(raw_df: DataFrame) -> DataFrame:
    """Stage the SKU dimension or its dated extracts."""
    return raw_df.withColumnRenamed("seasonality_flag", "is_seasonal").withColumns(
        _nan_to_null("unit_cost", "selling_price", "storage_cost_per_unit_per_day")
    )


def stage_vendors(raw_df: DataFrame) -> DataFrame:
    """Stage the vendor dimension or its dated extracts."""
    return raw_df.withColumns(
        _cast_to_dates("contract_start_date")
        | _nan_to_null("lead_time_variance_days", "defect_rate")
    )


def stage_warehouses(raw_df: DataFrame) -> DataFrame:
    """Stage the warehouse dimension."""
    return raw_df.withColumns(_nan_to_null("location_lat", "location_lon"))


def stage_demand(raw_df: DataFrame) -> DataFrame:
    """Stage demand postings, which are additive per SKU, warehouse and day. Returns are negative."""
    return raw_df.withColumns(_cast_to_dates("demand_date"))


def stage_inventory(raw_df: DataFrame) -> DataFrame:
    """Stage inventory snapshots, adding available units (on hand minus reserved)."""
    available = F.col("on_hand_units") - F.col("reserved_units")
    return raw_df.withColumns(
        _cast_to_dates("snapshot_date") | {"available_units": available}
    )


def stage_orders(raw_df: DataFrame) -> DataFrame:
    """Stage customer orders with their order timestamp, order date and fulfillment status."""
    return raw_df.select(
        "order_id",
        F.col("order_date").alias("order_at"),
        F.to_date("order_date").alias("order_date"),
        "sku_id",
        "warehouse_id",
        "customer_segment",
        "units_ordered",
        "units_fulfilled",
        fulfillment_status("units_ordered", "units_fulfilled").alias(
            "fulfillment_status"
        ),
    )


def stage_shipments(raw_df: DataFrame) -> DataFrame:
    """Stage outbound shipments, adding transit days and the offset from the promised date."""
    return raw_df.withColumns(
        _cast_to_dates("promised_date", "shipped_date", "delivered_date")
        | {
            "transit_days": F.datediff("delivered_date", "shipped_date"),
            "delivery_offset_days": F.datediff("delivered_date", "promised_date"),
        }
    )


def stage_purchase_orders(raw_df: DataFrame) -> DataFrame:
    """Stage purchase orders, adding the arrival status and offset in days (negative if early)."""
    typed_df = raw_df.withColumns(
        _cast_to_dates("po_date", "expected_arrival_date", "actual_arrival_date")
        | _nan_to_null("unit_cost_at_po")
    )
    return typed_df.select(
        "po_id",
        "po_date",
        "vendor_id",
        "sku_id",
        "warehouse_id",
        "units_ordered",
        "expected_arrival_date",
        "actual_arrival_date",
        F.datediff("actual_arrival_date", "expected_arrival_date").alias(
            "arrival_offset_days"
        ),
        arrival_status("expected_arrival_date", "actual_arrival_date").alias(
            "arrival_status"
        ),
        "unit_cost_at_po",
    )


def stage_forecast(raw_df: DataFrame) -> DataFrame:
    """Stage issued forecasts, dropping placeholder rows and renaming the ``yhat`` columns."""
    column_mapping = {
        "yhat": "forecast_units",
        "yhat_lower": "forecast_units_lower",
        "yhat_upper": "forecast_units_upper",
    }
    return (
        raw_df.filter(~F.col("sku_id").eqNullSafe(PLACEHOLDER_SKU))
        .withColumns(_cast_to_dates("forecast_date") | _nan_to_null(*column_mapping))
        .withColumnsRenamed(column_mapping)
    )
