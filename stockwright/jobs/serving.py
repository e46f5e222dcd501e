"""Serving layer for stored results: ad-hoc SQL, catalog views and storage maintenance."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs.builds import register_staging_views
from stockwright.jobs.runs import open_job
from stockwright.sources.files import Location
from stockwright.sources.store import Store


def sql(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, *, statement: str
) -> DataFrame:
    """Run SQL over the staging views (stg_...) and the stored result tables."""
    network, store = open_job(spark, data_dir, out_dir)
    register_staging_views(network)
    for name in store.names():
        store.register_view(name)
    return spark.sql(statement)


def publish_views(spark: SparkSession, out_dir: str, *, database: str) -> DataFrame:
    """Create or replace a catalog view over each mart and dashboard panel, for BI tools.

    Run this after the jobs finish. Each view switches to the new data atomically.
    """
    store = Store(spark, Location(spark, out_dir).qualified().path)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in store.names():
        folders = store.table(name).folders().values()
        if name.startswith(("mart_", "panel_")) and folders:
            query = " UNION ALL ".join(
                f"SELECT * FROM parquet.`{folder}`" for folder in folders
            )
            spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query}")
    return (
        spark.sql(f"SHOW VIEWS IN {database}")
        .filter("NOT isTemporary")
        .drop("isTemporary")
    )


def stored_folders(spark: SparkSession, out_dir: str) -> DataFrame:
    """List the data folders of the stored tables, and whether each is still in use."""
    store, rows = Store(spark, out_dir), []
    for name in (
        f"{base_name}{suffix}"
        for base_name in store.names()
        for suffix in ("", "/journal")
    ):
        table = store.table(name)
        rows += [(name, folder, True) for folder in table.folders().values()]
        rows += [(name, folder, False) for folder in table.unused_folders()]
    return spark.createDataFrame(
        rows, "table_name string, folder string, in_use boolean"
    )
