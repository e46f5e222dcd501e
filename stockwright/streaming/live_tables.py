"""Streaming entry points for the live tables.

Each streams one input table from ``data_dir``, writes its result to ``out_dir`` and resumes from
its checkpoint. ``files_per_batch`` limits the micro-batch size. With ``interval``, the stream keeps
running instead of returning once all available data has been processed.
"""

from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators.history import SKU_PRICES_SPEC, VENDOR_TERMS_SPEC
from stockwright.sources import staging
from stockwright.sources.extracts import read_source, stream_source
from stockwright.sources.scratch import working_tables
from stockwright.sources.store import Store, PartitionedTable
from stockwright.streaming import merges
from stockwright.streaming.sink import run_merge_stream


def stream_otif_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update each warehouse's monthly OTIF rate as shipments arrive.

    Orders are a static snapshot taken when the stream starts. They are sorted by ID and materialized
    once, on the first micro-batch, so each batch reads only the range containing its order IDs.
    Restart the stream to pick up newer orders.
    """
    orders = staging.stage_orders(read_source(spark, data_dir, "fact_orders"))
    stream_df = stream_source(spark, data_dir, "fact_shipments", files_per_batch)
    table = Store(spark, out_dir).table("live_otif_monthly")
    with working_tables(spark) as materialize_temp:
        get_orders = cache(
            lambda: materialize_temp(
                orders.select("order_id", "units_ordered").orderBy("order_id")
            )
        )

        def merge(table: PartitionedTable, shipments: DataFrame, batch_id: int) -> None:
            merges.merge_otif(table, shipments, batch_id, orders=get_orders())

        return run_merge_stream(
            staging.stage_shipments(stream_df), table, merge, interval
        )


def stream_weekly_demand(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update weekly demand per SKU-warehouse pair as postings arrive, however late."""
    stream_df = stream_source(spark, data_dir, "fact_demand_daily", files_per_batch)
    table = Store(spark, out_dir).table("live_weekly_demand")
    return run_merge_stream(
        staging.stage_demand(stream_df), table, merges.merge_weekly_demand, interval
    )


def stream_latest_inventory(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the latest stock per SKU-warehouse pair; older snapshots never replace newer ones."""
    stream_df = stream_source(
        spark, data_dir, "fact_inventory_snapshot", files_per_batch
    )
    table = Store(spark, out_dir).table("live_inventory")
    return run_merge_stream(
        staging.stage_inventory(stream_df), table, merges.merge_latest_stock, interval
    )


def stream_stockout_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain one alert per stockout, opened when stock runs out and closed on restock."""
    stream_df = stream_source(
        spark, data_dir, "fact_inventory_snapshot", files_per_batch
    )
    table = Store(spark, out_dir).table("live_stockouts")
    alerts = run_merge_stream(
        staging.stage_inventory(stream_df), table, merges.merge_stockouts, interval
    )
    return alerts.drop("count_dates")


def stream_sku_pricing_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the SCD Type 2 history of SKU prices as extracts arrive, even out of order."""
    stream_df = stream_source(spark, data_dir, "sku_extracts", files_per_batch)
    table = Store(spark, out_dir).table("live_sku_pricing")
    merge = partial(merges.merge_versions, tracking=SKU_PRICES_SPEC)
    return run_merge_stream(staging.stage_skus(stream_df), table, merge, interval)


def stream_vendor_contract_history(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Update the SCD Type 2 history of vendor terms as extracts arrive, even out of order."""
    stream_df = stream_source(spark, data_dir, "vendor_extracts", files_per_batch)
    table = Store(spark, out_dir).table("live_vendor_contracts")
    merge = partial(merges.merge_versions, tracking=VENDOR_TERMS_SPEC)
    return run_merge_stream(staging.stage_vendors(stream_df), table, merge, interval)
