"""Jobs that maintain the SCD Type 2 history tables for vendor terms and SKU prices."""

from collections import Counter
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.calendar import timestamp_ntz_literal
from stockwright.jobs.runs import open_job
from stockwright.operators.history import (
    SKU_PRICES_SPEC,
    VENDOR_TERMS_SPEC,
    build_history,
    merge_history,
    revise_history,
)
from stockwright.plans.network import SupplyNetwork
from stockwright.sources.schemas import get_declared_columns
from stockwright.sources.store import Store

VENDOR_HISTORY = "vendor_contract_snapshot"
SKU_HISTORY = "sku_pricing_snapshot"
HISTORIES = {VENDOR_HISTORY: VENDOR_TERMS_SPEC, SKU_HISTORY: SKU_PRICES_SPEC}


class LateExtractError(ValueError):
    """Past rows have changed, but extracts needed to rebuild the history are missing."""


@dataclass
class _DailyChecksums:
    """Row count and order-independent checksum (sum of row hashes) per extract date."""

    rows: Counter = field(default_factory=Counter)
    checksums: Counter = field(default_factory=Counter)


def _compute_checksums(
    extracts_df: DataFrame, is_new: Column
) -> tuple[_DailyChecksums, _DailyChecksums]:
    """Return daily checksums for the rows up to the previous watermark and for the new rows."""
    # xxhash64 skips nulls, so hash a null indicator alongside each value.
    hash_inputs = [
        expr for name in sorted(extracts_df.columns) for expr in (name, F.isnull(name))
    ]
    checksum = F.sum(
        F.shiftrightunsigned(F.xxhash64(*hash_inputs), 1).cast("decimal(28, 0)")
    )
    daily_df = extracts_df.groupBy(F.to_date("extracted_at"), is_new).agg(
        F.count("*"), checksum
    )
    stats = _DailyChecksums(), _DailyChecksums()
    for day, new_flag, row_count, hash_sum in daily_df.collect():
        stats[new_flag].rows[day.isoformat()] = row_count
        stats[new_flag].checksums[day.isoformat()] = int(hash_sum)
    return stats


def _find_earliest_changed_day(
    stored: _DailyChecksums, incoming: _DailyChecksums
) -> datetime | None:
    """Return the earliest day whose incoming checksum differs from the stored one, if any."""
    changed_days = [
        day
        for day, checksum in incoming.checksums.items()
        if checksum != stored.checksums[day]
    ]
    if not changed_days:
        return None
    if incomplete_days := [
        day for day in stored.rows - incoming.rows if day >= min(changed_days)
    ]:
        raise LateExtractError(
            f"the rows of {min(changed_days)} need all extracts of {sorted(incomplete_days)}"
        )
    return datetime.fromisoformat(min(changed_days))


def merge_extracts(
    store: Store, history: str, extracts_df: DataFrame, through: datetime
) -> None:
    """Merge extracts up to and including ``through`` into a history table.

    The table stores a watermark and daily checksums, so the merge is idempotent. Late-arriving or
    corrected rows trigger a rebuild from their extract date. This requires all extracts from that
    date onward; older ones may have been archived.
    """
    table = store.table(history)
    spec = HISTORIES[history]
    extracted_at = F.col("extracted_at")
    state = table.mark() or {"through": through.isoformat()}
    watermark = datetime.fromisoformat(state["through"])
    stored_stats = _DailyChecksums(
        Counter(state.get("rows")), Counter(state.get("checksums"))
    )
    through = max(through, watermark)
    is_new = extracted_at > timestamp_ntz_literal(watermark)
    eligible_df = extracts_df.filter(extracted_at <= timestamp_ntz_literal(through))
    past_stats, new_stats = _compute_checksums(eligible_df, is_new)

    if not table.exists():
        history_df = build_history(eligible_df, spec)
    elif since := _find_earliest_changed_day(stored_stats, past_stats):
        retained_df = table.read().filter(
            F.col("valid_from") < timestamp_ntz_literal(since)
        )
        history_df = revise_history(
            retained_df,
            eligible_df.filter(extracted_at >= timestamp_ntz_literal(since)),
            spec,
        )
    elif new_stats.rows:
        history_df = merge_history(table.read(), eligible_df.filter(is_new), spec)
    else:
        return
    state = {
        "through": through.isoformat(),
        "rows": Counter({**stored_stats.rows, **past_stats.rows}) + new_stats.rows,
        "checksums": Counter({**stored_stats.checksums, **past_stats.checksums})
        + new_stats.checksums,
    }
    table.replace(history_df, mark=state)


def snapshot_master(
    network: SupplyNetwork, store: Store, history: str, run_at: datetime
) -> None:
    """Merge the current vendor or product master into its history as an extract at ``run_at``.

    Retrying the latest run is a no-op. Current master data cannot backfill an earlier snapshot.
    """
    if (state := store.table(history).mark()) and state[
        "through"
    ] == run_at.isoformat():
        return
    master_df, schema_name = {
        VENDOR_HISTORY: (network.vendors, "vendor_extracts"),
        SKU_HISTORY: (network.skus, "sku_extracts"),
    }[history]
    extract_df = master_df.withColumn(
        "extracted_at", timestamp_ntz_literal(run_at)
    ).select(get_declared_columns(schema_name))
    merge_extracts(store, history, extract_df, run_at)


def _backfill_history(store: Store, history: str, extracts_df: DataFrame) -> DataFrame:
    """Load all earlier extracts in one pass, then merge the latest extract incrementally."""
    timestamps_df = (
        extracts_df.select("extracted_at")
        .dropna()
        .distinct()
        .orderBy(F.desc("extracted_at"))
    )
    for through in sorted(ts for (ts,) in timestamps_df.take(2)) or [datetime.min]:
        merge_extracts(store, history, extracts_df, through)
    return store.register_view(history)


def vendor_contract_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the vendor contract terms history through the latest vendor extract."""
    network, store = open_job(spark, data_dir, out_dir)
    return _backfill_history(store, VENDOR_HISTORY, network.vendor_extracts)


def sku_pricing_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the SKU cost and price history through the latest product extract."""
    network, store = open_job(spark, data_dir, out_dir)
    return _backfill_history(store, SKU_HISTORY, network.sku_extracts)
