"""Ingestion jobs: data quality checks, quarantine, policy loading and sample exports."""

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.jobs.runs import open_job
from stockwright.operators.check_suites import CHECKED_INPUTS, ROW_RULES, SOURCE_CHECKS
from stockwright.operators.checks import run_checks, split_by_rules
from stockwright.operators.dimensions import strictest, with_service_policy
from stockwright.operators.relational import with_label_columns, union_by_name
from stockwright.plans.network import SupplyNetwork
from stockwright.session import run_in_parallel
from stockwright.sources.csv_files import read_csv
from stockwright.sources.extracts import POLICY_TABLES, get_policy_file_location
from stockwright.sources.schemas import ERP_TABLES, SKU_WAREHOUSE_KEY, SCHEMAS
from stockwright.sources.store import Store

log = logging.getLogger(__name__)

QUALITY_REPORT = "quality_report"

# Key columns that identify a quarantined row in each table.
_ROW_KEYS = {
    "fact_demand_daily": ["demand_date", *SKU_WAREHOUSE_KEY],
    "fact_orders": ["order_id"],
    "fact_inventory_snapshot": ["snapshot_date", *SKU_WAREHOUSE_KEY],
    "fact_purchase_orders": ["po_id"],
}


def open_tables(
    network: SupplyNetwork, table_names: Iterable[str]
) -> dict[str, DataFrame]:
    """Open input tables up front, so that a missing table fails the job before any write."""
    table_names = list(table_names)
    dfs = run_in_parallel(
        network.spark, [partial(network.raw, table) for table in table_names]
    )
    return dict(zip(table_names, dfs))


def store_report(store: Store, name: str, report: DataFrame) -> DataFrame:
    """Store a data quality report (one row per check) and log a warning for each failed check."""
    published_df = store.publish(name, report.coalesce(1))
    for failed_check in published_df.filter("NOT passed").drop("passed").collect():
        log.warning("%s.%s fails %s %d times", *failed_check)
    return published_df


def quality_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the data quality checks on all inputs and store the failure count of each check."""
    network, store = open_job(spark, data_dir, out_dir)
    tables = open_tables(network, CHECKED_INPUTS)
    return store_report(store, QUALITY_REPORT, run_checks(tables, SOURCE_CHECKS))


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split fact tables into ``clean_<table>`` and ``quarantine_<table>``; list invalid rows."""
    network, store = open_job(spark, data_dir, out_dir)
    write_tasks = []
    for table, df in open_tables(network, ROW_RULES).items():
        for prefix, split_df in zip(
            ("clean", "quarantine"), split_by_rules(df, ROW_RULES[table])
        ):
            write_tasks.append(
                partial(store.table(f"{prefix}_{table}").replace, split_df)
            )
    run_in_parallel(spark, write_tasks)
    return union_by_name(
        with_label_columns(store.read(f"quarantine_{table}"), table_name=table).select(
            "table_name",
            F.concat_ws("|", *key_columns).alias("row_key"),
            "broken_rules",
        )
        for table, key_columns in _ROW_KEYS.items()
    )


def load_policies(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, policy_dir: str
) -> DataFrame:
    """Store and validate the two policy CSV files in ``policy_dir``, and resolve them per SKU."""
    network, store = open_job(spark, data_dir, out_dir)

    def load_policy_table(table: str) -> DataFrame:
        location = get_policy_file_location(spark, policy_dir, table)
        return store.publish(table, read_csv(spark, location.path, SCHEMAS[table]))

    policy_dfs = run_in_parallel(
        spark, [partial(load_policy_table, table) for table in POLICY_TABLES]
    )
    report = run_checks(dict(zip(POLICY_TABLES, policy_dfs)), SOURCE_CHECKS)
    store_report(store, "policy_quality_report", report)
    return with_service_policy(network.skus, *map(strictest, policy_dfs)).select(
        "sku_id",
        "abc_class",
        "target_service_level",
        "stockout_penalty_per_unit",
        "penalty_source",
    )


def export_csv_samples(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    sample_rows: int = 1000,
) -> DataFrame:
    """Export the first rows of each raw table, sorted by all columns, to ``sample_<table>``.

    Returns the ``dim_skus`` sample, read back from its CSV file.
    """
    network, store = open_job(spark, data_dir, out_dir)
    sample_tables = {table: store.table(f"sample_{table}") for table in ERP_TABLES}

    def export_sample(table: str) -> None:
        df = network.raw(table)
        sample_df = df.orderBy(*map(F.asc_nulls_last, df.columns)).limit(sample_rows)
        sample_tables[table].replace(sample_df, as_csv=True)
        log.info(
            "The sample of %s is in %s", table, *sample_tables[table].folders().values()
        )

    run_in_parallel(spark, [partial(export_sample, table) for table in sample_tables])
    return sample_tables["dim_skus"].read()
