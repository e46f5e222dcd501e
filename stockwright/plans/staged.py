"""Staged tables for ad-hoc analysis. Invalid and duplicate rows are retained."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.dimensions import with_dimensions
from stockwright.plans.network import SupplyNetwork
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY


def stage_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed product master, with its seasonality flag as ``is_seasonal``."""
    return SupplyNetwork(spark, data_dir).skus


def stage_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed vendor master with contract terms."""
    return SupplyNetwork(spark, data_dir).vendors


def stage_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed warehouse master."""
    return SupplyNetwork(spark, data_dir).warehouses


def stage_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed demand records."""
    return SupplyNetwork(spark, data_dir).demand


def stage_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed inventory snapshots with available units."""
    return SupplyNetwork(spark, data_dir).inventory


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed customer orders, each labelled complete, partial or unfilled."""
    return SupplyNetwork(spark, data_dir).orders


def stage_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed shipments with transit time and delivery delay."""
    return SupplyNetwork(spark, data_dir).shipments


def stage_purchase_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed purchase orders with the offset between actual and expected arrival."""
    return SupplyNetwork(spark, data_dir).purchase_orders


def stage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the issued forecasts without placeholder rows; empty if there is no forecast file."""
    return SupplyNetwork(spark, data_dir).forecast


def orders_with_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its product, warehouse, primary vendor and service level target."""
    network = SupplyNetwork(spark, data_dir)
    return with_dimensions(
        network.orders,
        network.skus,
        network.warehouses,
        network.vendors,
        network.service_levels,
    ).select(
        "order_id",
        *SKU_WAREHOUSE_KEY,
        "units_ordered",
        "sku_name",
        "category",
        "abc_class",
        "primary_vendor_id",
        "warehouse_name",
        "region",
        "vendor_name",
        "contract_lead_time_days",
        "target_service_level",
    )
