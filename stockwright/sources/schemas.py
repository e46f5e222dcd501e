"""Declared schemas for all input tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Composite key of a SKU-warehouse pair: one SKU at one warehouse.
SKU_WAREHOUSE_KEY = ["sku_id", "warehouse_id"]

SCHEMAS = {
    "dim_skus": (
        "sku_id string, sku_name string, category string, subcategory string, unit_cost double, "
        "selling_price double, storage_cost_per_unit_per_day double, shelf_life_days bigint, "
        "seasonality_flag boolean, abc_class string, primary_vendor_id string"
    ),
    "dim_vendors": (
        "vendor_id string, vendor_name string, country string, contract_lead_time_days bigint, "
        "lead_time_variance_days double, payment_terms_days bigint, defect_rate double, "
        "contract_start_date timestamp_ntz"
    ),
    "dim_warehouses": (
        "warehouse_id string, warehouse_name string, region string, capacity_units bigint, "
        "location_lat double, location_lon double"
    ),
    "fact_demand_daily": (
        "demand_date date, sku_id string, warehouse_id string, units_demanded bigint"
    ),
    "fact_inventory_snapshot": (
        "snapshot_date date, sku_id string, warehouse_id string, on_hand_units bigint, "
        "reserved_units bigint, in_transit_units bigint"
    ),
    "fact_orders": (
        "order_id string, order_date timestamp_ntz, sku_id string, warehouse_id string, "
        "customer_segment string, units_ordered bigint, units_fulfilled bigint"
    ),
    "fact_shipments": (
        "shipment_id string, order_id string, sku_id string, warehouse_id string, "
        "promised_date timestamp_ntz, shipped_date timestamp_ntz, delivered_date timestamp_ntz, "
        "units_shipped bigint"
    ),
    "fact_purchase_orders": (
        "po_id string, po_date timestamp_ntz, vendor_id string, sku_id string, "
        "warehouse_id string, units_ordered bigint, expected_arrival_date timestamp_ntz, "
        "actual_arrival_date timestamp_ntz, unit_cost_at_po double"
    ),
    "vendor_extracts": (
        "vendor_id string, extracted_at timestamp_ntz, vendor_name string, country string, "
        "contract_lead_time_days bigint, lead_time_variance_days double, "
        "payment_terms_days bigint, defect_rate double, contract_start_date timestamp_ntz"
    ),
    "sku_extracts": (
        "sku_id string, extracted_at timestamp_ntz, sku_name string, category string, "
        "subcategory string, unit_cost double, selling_price double, "
        "storage_cost_per_unit_per_day double, abc_class string"
    ),
    "planner_forecasts": (
        "forecast_date date, sku_id string, warehouse_id string, yhat double, yhat_lower double, "
        "yhat_upper double, model_run_id string"
    ),
    "stockout_cost_overrides": "sku_id string, stockout_penalty_per_unit double",
    "service_level_targets": (
        "abc_class string, target_service_level double, stockout_penalty_per_unit double"
    ),
}

# The three dimension tables and five fact tables delivered daily by the ERP system.
ERP_TABLES = [name for name in SCHEMAS if name.startswith(("dim_", "fact_"))]


class MissingInputError(ValueError):
    """Raised when a required table or column is missing."""


def get_declared_columns(table: str) -> list[str]:
    """Return the column names of an input table in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(",")]


def find_missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the sorted names of the required columns missing from ``df``."""
    return sorted(set(required) - set(df.columns))


def require_columns(df: DataFrame, required: Iterable[str], input_name: str) -> None:
    """Raise :class:`MissingInputError`, naming ``input_name``, if ``df`` lacks a required column."""
    if missing := find_missing_columns(df, required):
        raise MissingInputError(f"{input_name} lacks the columns {', '.join(missing)}")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can eliminate joins to it."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.range(0).select().limit(0).to(schema.toNullable())
