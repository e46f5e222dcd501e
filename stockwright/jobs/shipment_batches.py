"""Incremental OTIF mart updates from batches of new and corrected shipments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.jobs.runs import open_job
from stockwright.operators.fulfilment import build_batch_otif_lines, otif_summary
from stockwright.plans.network import SupplyNetwork
from stockwright.sources.extracts import read_source
from stockwright.sources.staging import stage_shipments
from stockwright.sources.store import Store, PartitionedTable, list_month_partitions

SHIPMENTS = "shipments"
INCREMENTAL_OTIF = "mart_otif_incremental"


def upsert_shipments(
    shipments: PartitionedTable, batch_df: DataFrame, number: int
) -> None:
    """Upsert raw shipments by id, rewriting only the affected month partitions.

    These are the months in the batch and any month a corrected shipment has moved out of. Batch
    numbers must increase. An already applied batch is skipped; any other older batch raises an
    error, since it could overwrite later corrections.
    """
    upsert_df = stage_shipments(batch_df).withColumn(
        "batch", F.lit(number).cast("bigint")
    )
    months = []
    # Batch numbers applied so far, stored as inclusive [start, end] ranges.
    applied_ranges = shipments.mark() or []
    if applied_ranges:
        if any(start <= number <= end for start, end in applied_ranges):
            return
        if number < applied_ranges[-1][1]:
            raise ValueError(
                f"batch {number} was never applied, but batch {applied_ranges[-1][1]} was"
            )
        ids_df = upsert_df.select("shipment_id")
        replaced_df = shipments.read().join(ids_df, "shipment_id", "left_semi")
        months = list_month_partitions(
            upsert_df.unionByName(replaced_df), "shipped_date"
        )
        upsert_df = upsert_df.unionByName(
            shipments.read(months).join(ids_df, "shipment_id", "left_anti")
        )
    start = (
        applied_ranges.pop()[0]
        if applied_ranges and applied_ranges[-1][1] == number - 1
        else number
    )
    shipments.replace_months(
        upsert_df, "shipped_date", months, mark=[*applied_ranges, [start, number]]
    )


def refresh_otif(
    network: SupplyNetwork, shipments: PartitionedTable, mart: PartitionedTable
) -> None:
    """Rebuild the mart partitions whose shipments were rewritten since the last refresh."""
    processed = mart.mark() or {}
    current = shipments.folders()
    stale_months = [
        month
        for month in processed | current
        if processed.get(month) != current.get(month)
    ]
    if stale_months or not mart.exists():
        lines_df = build_batch_otif_lines(shipments.read(stale_months), network.orders)
        summary_df = otif_summary(
            lines_df, network.skus, network.warehouses, greatest=["batch"]
        )
        mart.replace_months(summary_df, "ship_month", stale_months, mark=current)


def apply_shipment_batch(
    network: SupplyNetwork, store: Store, batch_df: DataFrame, number: int
) -> None:
    """Upsert a batch and refresh the mart. If interrupted in between, the next call recovers."""
    shipments = store.table(SHIPMENTS)
    upsert_shipments(shipments, batch_df, number)
    refresh_otif(network, shipments, store.table(INCREMENTAL_OTIF))


def read_incremental_otif(store: Store) -> DataFrame:
    """Read the stored mart. ``touched`` flags groups with a shipment from the latest batch."""
    in_latest_batch = F.col("batch") == store.table(SHIPMENTS).mark()[-1][1]
    return (
        store.read(INCREMENTAL_OTIF)
        .withColumn("touched", in_latest_batch)
        .drop("batch")
    )


def merge_shipments(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    batch_dir: str,
    batch_number: int,
) -> DataFrame:
    """Merge ``fact_shipments`` from ``batch_dir`` into the stored shipments and OTIF mart."""
    network, store = open_job(spark, data_dir, out_dir)
    batch_df = read_source(spark, batch_dir, "fact_shipments")
    apply_shipment_batch(network, store, batch_df, batch_number)
    return read_incremental_otif(store)
