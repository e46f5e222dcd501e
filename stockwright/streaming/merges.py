"""Merge staged micro-batches into the live tables. Results are independent of arrival order.

Each batch reads and writes only the affected month partitions or keys, so cost scales with batch
size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.operators.demand import aggregate_weekly_demand
from stockwright.operators.fulfilment import (
    build_batch_otif_lines,
    aggregate_otif_by_warehouse_month,
    roll_up_otif,
)
from stockwright.operators.history import Scd2Spec, build_history, revise_history
from stockwright.operators.inventory import (
    get_latest_stock,
    update_stockouts,
    compute_stock_states,
    find_stockouts,
)
from stockwright.operators.relational import prefilter_sorted_by_keys
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY
from stockwright.sources.scratch import working_tables
from stockwright.sources.store import PartitionedTable, list_month_partitions


def _union_with_stored(table: PartitionedTable, df: DataFrame) -> DataFrame:
    return df.unionByName(table.read(if_missing=df.schema))


def merge_otif(
    table: PartitionedTable, shipments: DataFrame, number: int, *, orders: DataFrame
) -> None:
    """Add new shipments to the OTIF counts per warehouse and month."""
    counts = _union_with_stored(
        table,
        aggregate_otif_by_warehouse_month(build_batch_otif_lines(shipments, orders)),
    )
    table.replace(roll_up_otif(counts, "warehouse_id", "ship_month"), mark=number)


def merge_weekly_demand(
    table: PartitionedTable, postings: DataFrame, number: int
) -> None:
    """Add new postings to the weekly totals, rewriting only the affected month partitions."""
    weekly_demand = aggregate_weekly_demand(postings)
    if table.exists():
        weekly_demand = (
            weekly_demand.unionByName(
                table.read(list_month_partitions(weekly_demand, "week_start"))
            )
            .groupBy(*SKU_WAREHOUSE_KEY, "week_start")
            .agg(*[F.sum(name).alias(name) for name in ("posting_count", "units")])
        )
    table.replace_months(weekly_demand, "week_start", mark=number)


def _read_affected_rows(
    table: PartitionedTable, affected_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Read the stored rows for a batch's keys, inner joined with ``affected_keys``."""
    return prefilter_sorted_by_keys(table.read(), affected_keys.select(*key)).join(
        affected_keys, list(key)
    )


def merge_latest_stock(table: PartitionedTable, counts: DataFrame, number: int) -> None:
    """Upsert the latest snapshot per SKU-warehouse pair across stored and incoming rows."""
    with working_tables(counts.sparkSession) as materialize_temp:
        if table.exists():
            counts = materialize_temp(get_latest_stock(counts))
            counts = counts.unionByName(
                _read_affected_rows(
                    table, counts.select(SKU_WAREHOUSE_KEY), SKU_WAREHOUSE_KEY
                )
            )
        table.add_layer(
            get_latest_stock(counts), SKU_WAREHOUSE_KEY, number, upsert=True
        )


def _append_to_journal(
    table: PartitionedTable, df: DataFrame, key: Sequence[str], number: int
) -> PartitionedTable:
    """Idempotently append a batch to the table's journal for later replay; return the journal."""
    journal = PartitionedTable(table.location / "journal")
    if not journal.exists() or number > journal.mark():
        journal.add_layer(df, key, number, upsert=False)
    return journal


def _read_journal_since(
    journal: PartitionedTable,
    affected_keys: DataFrame,
    key: Sequence[str],
    date_column: str,
) -> DataFrame:
    """Read journal rows on or after each affected key's ``since`` date, skipping older layers."""
    row_date = F.col(date_column)
    min_since = affected_keys.agg(F.min("since")).first()[0]
    return _read_affected_rows(journal, affected_keys, key).filter(
        (row_date >= min_since) & (row_date >= F.col("since"))
    )


def merge_versions(
    table: PartitionedTable, extracts: DataFrame, number: int, *, tracking: Scd2Spec
) -> None:
    """Merge extracts into an SCD Type 2 history, recomputing each key from its earliest new row."""
    key, since = [tracking.key], F.col("since")
    dated_extracts = extracts.withColumn("extracted_on", F.to_date("extracted_at"))
    journal = _append_to_journal(table, dated_extracts, key, number)
    with working_tables(extracts.sparkSession) as materialize_temp:
        if table.exists():
            affected_keys = materialize_temp(
                dated_extracts.groupBy(key).agg(F.min("extracted_on").alias("since"))
            )
            prior_versions = _read_affected_rows(table, affected_keys, key).filter(
                F.to_date("valid_from") < since
            )
            recent_extracts = _read_journal_since(
                journal, affected_keys, key, "extracted_on"
            ).drop("since", "extracted_on")
            history = revise_history(
                prior_versions.drop("since"), recent_extracts, tracking
            )
        else:
            history = build_history(journal.read().drop("extracted_on"), tracking)
        table.add_layer(history, key, number, upsert=True)


def merge_stockouts(table: PartitionedTable, counts: DataFrame, number: int) -> None:
    """Open, extend, close or split stockouts, recomputing each key from its earliest new snapshot."""
    states = compute_stock_states(counts)
    journal = _append_to_journal(table, states, SKU_WAREHOUSE_KEY, number)
    with working_tables(counts.sparkSession) as materialize_temp:
        if table.exists():
            affected_keys = materialize_temp(
                states.groupBy(SKU_WAREHOUSE_KEY).agg(
                    F.min("snapshot_date").alias("since")
                )
            )
            recent_states = _read_journal_since(
                journal, affected_keys, SKU_WAREHOUSE_KEY, "snapshot_date"
            )
            stockouts = update_stockouts(
                _read_affected_rows(table, affected_keys, SKU_WAREHOUSE_KEY),
                recent_states.drop("since"),
            )
        else:
            stockouts = find_stockouts(journal.read())
        table.add_layer(stockouts, SKU_WAREHOUSE_KEY, number, upsert=True)
