"""Inventory queries: stock levels, days of supply and valuation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import exposure, inventory, point_in_time, reports
from stockwright.operators.reports import FilterValues
from stockwright.plans.network import SupplyNetwork


def _load_cover_with_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    network = SupplyNetwork(spark, data_dir)
    return network.cover.join(network.warehouses, "warehouse_id", "left")


def latest_snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each SKU-warehouse pair's latest snapshot, including duplicates."""
    return inventory.latest_snapshot_rows(SupplyNetwork(spark, data_dir).inventory)


def open_po_units(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return open purchase order units per SKU-warehouse pair, including unstocked pairs."""
    network = SupplyNetwork(spark, data_dir, as_of)
    return inventory.open_po_units(network.purchase_orders, network.as_of)


def inventory_position(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return the latest stock plus open purchase orders for each stocked SKU-warehouse pair."""
    return SupplyNetwork(spark, data_dir, as_of).position


def inventory_health_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of supply and stockout risk as of each inventory snapshot."""
    network = SupplyNetwork(spark, data_dir)
    return inventory.compute_health_by_snapshot(network.inventory, network.demand)


def inventory_value_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each inventory snapshot at the cost and price in effect on its snapshot date."""
    network = SupplyNetwork(spark, data_dir)
    return point_in_time.inventory_value_as_of(network.inventory, network.price_history)


def inventory_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual inventory turnover per stocked SKU-warehouse pair and flag excess stock."""
    network = SupplyNetwork(spark, data_dir)
    return inventory.inventory_turnover(network.inventory, network.demand)


def stockout_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stockout with its lost demand and revenue."""
    network = SupplyNetwork(spark, data_dir)
    stockouts = inventory.find_stockouts(
        inventory.compute_stock_states(network.inventory)
    )
    return exposure.stockout_losses(stockouts, network.demand, network.skus)


def writedown_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock that will not sell within its shelf life, with its value and storage cost."""
    return exposure.writedown_exposure(SupplyNetwork(spark, data_dir).cover)


def capacity_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capacity utilization per warehouse and region from the latest snapshots."""
    network = SupplyNetwork(spark, data_dir)
    return inventory.capacity_utilization(network.stock, network.warehouses)


def inventory_by_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inventory value and mean stockout risk per ABC class."""
    return reports.inventory_by_abc(SupplyNetwork(spark, data_dir).cover)


def inventory_filter_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the regions and ABC classes of stocked pairs as inventory report filter options."""
    return reports.filter_options(_load_cover_with_warehouses(spark, data_dir))


def days_of_supply_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: FilterValues = None,
    classes: FilterValues = None
) -> DataFrame:
    """Count SKU-warehouse pairs by ABC class and days of supply, in 20-day buckets."""
    return reports.days_of_supply_histogram(
        _load_cover_with_warehouses(spark, data_dir), regions, classes
    )


def risk_heatmap(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: FilterValues = None,
    classes: FilterValues = None
) -> DataFrame:
    """Return mean stockout risk by region and ABC class.

    See :func:`inventory_filter_choices` for the valid values of both filters.
    """
    return reports.risk_heatmap(
        _load_cover_with_warehouses(spark, data_dir), regions, classes
    )


def top_slow_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    regions: FilterValues = None,
    classes: FilterValues = None
) -> DataFrame:
    """Return the 20 slow-moving SKU-warehouse pairs with the highest inventory value."""
    return reports.top_slow_movers(
        _load_cover_with_warehouses(spark, data_dir), regions, classes
    )


def executive_kpis(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return a single-row summary of inventory value, service rates, stockouts and reorders."""
    network = SupplyNetwork(spark, data_dir, as_of)
    return reports.executive_kpis(network.signals, network.otif_lines)
