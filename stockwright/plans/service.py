"""Queries for customer orders and fulfilment performance."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import fulfilment, point_in_time, reports
from stockwright.plans.network import SupplyNetwork
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY


def shipment_otif_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each shipment as on time and in full (OTIF), late, short, or late and short."""
    return SupplyNetwork(spark, data_dir).otif_lines.select(
        "shipment_id",
        "order_id",
        *SKU_WAREHOUSE_KEY,
        "ship_month",
        "units_shipped",
        "units_ordered",
        "transit_days",
        "delivery_offset_days",
        "otif_status",
    )


def otif_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide OTIF rate for each of the last twelve months with shipments."""
    otif_lines_df = SupplyNetwork(spark, data_dir).otif_lines
    return reports.otif_monthly_trend(
        fulfilment.aggregate_otif_by_warehouse_month(otif_lines_df)
    )


def otif_by_region_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the OTIF rate per region and month."""
    network = SupplyNetwork(spark, data_dir)
    monthly_otif_df = fulfilment.aggregate_otif_by_warehouse_month(network.otif_lines)
    return reports.otif_by_region_month(
        monthly_otif_df.join(network.warehouses, "warehouse_id")
    )


def service_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each ABC class's OTIF and fill rate with its service level target."""
    network = SupplyNetwork(spark, data_dir)
    return fulfilment.service_attainment(network.otif_lines, network.skus)


def order_otif_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order-level OTIF and fill rate per segment and month, including unshipped orders."""
    network = SupplyNetwork(spark, data_dir)
    return fulfilment.order_otif_by_segment(network.orders, network.shipments)


def shipping_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shipping volume, speed and on-time performance over the last 90 days.

    Includes warehouses missing from the warehouse master.
    """
    network = SupplyNetwork(spark, data_dir)
    return fulfilment.shipping_speed(network.shipments, network.orders)


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate short-filled orders from the last 30 days per warehouse.

    Includes warehouses missing from the warehouse master.
    """
    return fulfilment.order_backlog(SupplyNetwork(spark, data_dir).orders)


def backlog_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each warehouse's backlog by order age."""
    return fulfilment.backlog_aging(SupplyNetwork(spark, data_dir).orders)


def network_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return network-wide totals of recent shipments and backlog, with the mean on-time rate."""
    return reports.network_kpis(SupplyNetwork(spark, data_dir).warehouse_performance())


def warehouse_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank warehouses by on-time performance and by backlog."""
    return reports.warehouse_ranking(
        SupplyNetwork(spark, data_dir).warehouse_performance()
    )


def order_margin_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue, cost and margin by category, using prices as of order time."""
    network = SupplyNetwork(spark, data_dir)
    return point_in_time.order_margin_as_of(network.orders, network.price_history)
