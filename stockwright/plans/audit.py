"""Data quality queries for the source extracts and the marts built from them."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import checks, diagnostics, inventory
from stockwright.operators.check_suites import (
    CHECKED_INPUTS,
    MART_CHECKS,
    SOURCE_CHECKS,
)
from stockwright.operators.relational import with_label_columns, union_by_name
from stockwright.operators.vendors import SCORING_INPUT_COLUMNS
from stockwright.plans.network import SupplyNetwork
from stockwright.session import run_in_parallel
from stockwright.sources.extracts import read_as_stored
from stockwright.sources.schemas import (
    ERP_TABLES,
    SKU_WAREHOUSE_KEY,
    get_declared_columns,
)


def table_contract_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each input table is non-empty and has its required columns.

    Failures are returned as rows rather than raised. The last row reports whether the vendor
    master can be scored directly, without building the scorecard.
    """
    readers = [partial(read_as_stored, spark, data_dir, table) for table in ERP_TABLES]
    raw_dfs = dict(zip(ERP_TABLES, run_in_parallel(spark, readers)))
    contracts = [("raw", table, get_declared_columns(table)) for table in ERP_TABLES]
    contracts.append(("vendor_scoring", "dim_vendors", SCORING_INPUT_COLUMNS))
    return union_by_name(
        with_label_columns(
            checks.check_table_shape(raw_dfs[table], columns),
            contract_name=contract,
            table_name=table,
        )
        for contract, table, columns in contracts
    )


def failed_check_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that fail each check in the quality report, for remediation."""
    network = SupplyNetwork(spark, data_dir)
    return checks.list_failures(
        {name: network.raw(name) for name in CHECKED_INPUTS}, SOURCE_CHECKS
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, SKU, warehouse) keys in the demand and inventory fact tables."""
    network = SupplyNetwork(spark, data_dir)

    def find_duplicates(table: str, date_column: str) -> DataFrame:
        df = network.raw(table).withColumnRenamed(date_column, "fact_date")
        return with_label_columns(
            checks.find_duplicate_keys(df, ["fact_date", *SKU_WAREHOUSE_KEY]),
            table_name=table,
        )

    return find_duplicates("fact_demand_daily", "demand_date").unionByName(
        find_duplicates("fact_inventory_snapshot", "snapshot_date")
    )


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKU, warehouse and vendor IDs in the fact tables with no matching dimension row."""
    network = SupplyNetwork(spark, data_dir)
    fact_dfs = {
        table: network.raw(table) for table in ERP_TABLES if table.startswith("fact_")
    }
    dim_tables = {
        "sku_id": "dim_skus",
        "warehouse_id": "dim_warehouses",
        "vendor_id": "dim_vendors",
    }
    return checks.find_orphan_ids(
        fact_dfs, {key: network.raw(table) for key, table in dim_tables.items()}
    )


def capacity_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the snapshot dates on which a warehouse's stock exceeded its capacity."""
    network = SupplyNetwork(spark, data_dir)
    return inventory.capacity_breaches(network.inventory, network.warehouses)


def mart_quality_report(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Run the declared data quality checks on all six marts before they are served."""
    network = SupplyNetwork(spark, data_dir, as_of, reuse=True)
    marts = {
        "inventory_health": network.inventory_health(),
        "otif_summary": network.otif_summary(),
        "vendor_scorecard": network.vendor_scorecard(),
        "warehouse_performance": network.warehouse_performance(),
        "forecast_accuracy": network.forecast_accuracy(network.forecast),
        "reorder_recommendations": network.reorder_recommendations(
            network.raw("planner_forecasts")
        ),
    }
    return checks.run_checks(marts, MART_CHECKS).withColumnRenamed(
        "table_name", "mart_name"
    )


def data_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile date ordering, partial fills, lateness and date range as a sanity check."""
    network = SupplyNetwork(spark, data_dir)
    return diagnostics.data_profile(network.shipments, network.orders, network.demand)


def lead_time_variability_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between vendors' contract lead times and delivery variability."""
    network = SupplyNetwork(spark, data_dir)
    return diagnostics.lead_time_variability_correlation(
        network.purchase_orders, network.vendors
    )


def weekly_swing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amplitude of the weekly demand cycle for seasonal and non-seasonal SKUs."""
    network = SupplyNetwork(spark, data_dir)
    return diagnostics.weekly_swing(network.demand, network.skus)


def holiday_lift(
    spark: SparkSession, data_dir: str, *, peak_days: Collection[date] | None = None
) -> DataFrame:
    """Compute the demand lift on peak trading days relative to an average day."""
    return diagnostics.holiday_lift(SupplyNetwork(spark, data_dir).demand, peak_days)
