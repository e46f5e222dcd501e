"""Slowly changing dimension (SCD) Type 2 history for master tables, and as-of joins against it.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). The current version
has a null ``valid_to``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from stockwright.functions.calendar import month_index
from stockwright.operators.relational import hint_merge_join_if_large


@dataclass(frozen=True)
class Scd2Spec:
    """A master table's business key and the tracked columns whose changes create a new version."""

    key: str
    columns: tuple[str, ...]


VENDOR_TERMS_SPEC = Scd2Spec(
    "vendor_id",
    (
        "contract_lead_time_days",
        "lead_time_variance_days",
        "payment_terms_days",
        "defect_rate",
    ),
)
SKU_PRICES_SPEC = Scd2Spec(
    "sku_id", ("unit_cost", "selling_price", "storage_cost_per_unit_per_day")
)


def _to_candidate_versions(extracts: DataFrame) -> DataFrame:
    """Convert extract rows to candidate versions by renaming ``extracted_at`` to ``valid_from``."""
    data_columns = [name for name in extracts.columns if name != "extracted_at"]
    return extracts.select(*data_columns, F.col("extracted_at").alias("valid_from"))


def _filter_changed_versions(candidates: DataFrame, tracking: Scd2Spec) -> DataFrame:
    """Keep each key's first row and rows that change a tracked column, and add ``valid_to``.

    Duplicates are adjacent in the sort order, so they are removed as well.
    """
    key_window = Window.partitionBy(tracking.key).orderBy(
        "valid_from", *tracking.columns
    )
    # Lag each column separately; a single struct would put a second copy of them in the shuffle.
    matches_previous = [
        F.col(name).eqNullSafe(F.lag(name).over(key_window))
        for name in tracking.columns
    ]
    is_unchanged = reduce(and_, matches_previous, F.row_number().over(key_window) > 1)
    return (
        candidates.withColumn("_unchanged", is_unchanged)
        .filter(~F.col("_unchanged"))
        .drop("_unchanged")
        .withColumn("valid_to", F.lead("valid_from").over(key_window))
    )


def build_history(extracts: DataFrame, tracking: Scd2Spec) -> DataFrame:
    """Build SCD2 history from master table extracts timestamped by ``extracted_at``.

    A key's first row opens a version, as does each row whose tracked columns differ from the
    previous row under null-safe comparison. A version keeps all values of the row that opened it.
    If a key is missing from an extract, its current version stays open.
    """
    return _filter_changed_versions(_to_candidate_versions(extracts), tracking)


def merge_history(
    history: DataFrame, extracts: DataFrame, tracking: Scd2Spec
) -> DataFrame:
    """Incrementally merge newer extracts into a history, with the same result as a full rebuild.

    Closed versions pass through without a shuffle. Rows no newer than their key's current version
    are ignored, which makes the merge idempotent.
    """
    is_open = F.col("valid_to").isNull()
    current_versions = (
        history.filter(is_open)
        .drop("valid_to")
        .withColumn("_opened", F.col("valid_from"))
    )
    current_valid_from = F.max("_opened").over(Window.partitionBy(tracking.key))
    candidates = (
        current_versions.unionByName(
            _to_candidate_versions(extracts), allowMissingColumns=True
        )
        .withColumn(
            "_stale",
            F.col("_opened").isNull() & (F.col("valid_from") <= current_valid_from),
        )
        .filter(~F.col("_stale").eqNullSafe(True))
        .drop("_opened", "_stale")
    )
    return history.filter(~is_open).unionByName(
        _filter_changed_versions(candidates, tracking)
    )


def revise_history(
    history: DataFrame, extracts: DataFrame, tracking: Scd2Spec
) -> DataFrame:
    """Rebuild a history from a cutoff time onward to handle a late-arriving extract.

    ``history`` holds the versions opened before the cutoff, and ``extracts`` holds every extract
    row at or after it. Rows that were originally unchanged must be included: if a late row splits
    their version, they open a new one that restores its values.
    """
    return _filter_changed_versions(
        history.drop("valid_to").unionByName(_to_candidate_versions(extracts)), tracking
    )


def _deduplicate_for_join(df: DataFrame, *keys: str) -> DataFrame:
    """Drop duplicate rows using the same shuffle and sort that a join on ``keys`` requires."""
    key_window = Window.partitionBy(*keys).orderBy(
        *[name for name in df.columns if name not in keys]
    )
    is_first = F.row_number().over(key_window) == F.rank().over(key_window)
    return df.withColumn("_is_first", is_first).filter("_is_first").drop("_is_first")


def _with_effective_version(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    to_period: Callable[[str], Column],
    output_column: str,
    distinct: bool = False,
) -> DataFrame:
    """Add the version effective at ``_at`` as a struct, using a range join binned by period."""
    version_struct = F.struct(*[column for column in versions.columns if column != key])
    covered_periods = F.explode(
        F.sequence(to_period("valid_from"), to_period("valid_to"))
    )
    binned_versions = versions.select(
        F.col(key).alias("_key"),
        covered_periods.alias("_period"),
        version_struct.alias(output_column),
    )
    # Precompute the period, since a sort would re-evaluate the expression for every comparison.
    binned_facts = facts.withColumn("_at_period", to_period("_at"))
    if distinct:
        binned_facts = _deduplicate_for_join(binned_facts, key, "_at_period")
    event_time = F.col("_at")
    version = F.col(output_column)
    join_conditions = [
        F.col(key) == F.col("_key"),
        F.col("_at_period") == F.col("_period"),
        version["valid_from"] <= event_time,
        version["valid_to"].isNull() | (event_time < version["valid_to"]),
    ]
    joined = binned_facts.join(
        hint_merge_join_if_large(binned_versions), join_conditions, "left"
    )
    return joined.drop("_key", "_period", "_at_period")


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: str,
    time_column: str,
    value_columns: Sequence[str],
    *,
    distinct: bool = False,
) -> DataFrame:
    """Join each fact to the ``value_columns`` of its key's version effective at ``time_column``.

    Dates are treated as midnight, and unmatched facts are kept with nulls. Versions valid at any
    midnight are exploded into one bin per month they cover, and the month is part of the join key.
    Each fact is therefore compared with at most 32 of them regardless of history length, and a
    skewed key is spread across its months. Intraday versions are binned by hour and can never match
    a date. The binned versions are counted eagerly. If there are many, a sort-merge join is used so
    that each task holds only its own partition and can spill to disk.

    ``distinct`` deduplicates the facts without an extra shuffle. All facts for a given key and
    month are then processed in one task.
    """
    last_month = history.agg(month_index(F.max("valid_from"))).scalar()

    def to_month_bin(column: str) -> Column:
        return F.least(month_index(column), last_month)

    def to_hour_bin(column: str) -> Column:
        return F.unix_date(F.to_date(column)) * 24 + F.hour(column)

    one_microsecond = "INTERVAL 1 MICROSECOND"
    is_intraday = F.expr(
        f"date(valid_from - {one_microsecond}) <=> date(valid_to - {one_microsecond})"
    )
    versions = history.select(key, *value_columns, "valid_from", "valid_to")
    timestamped_facts = facts.withColumn(
        "_at", F.col(time_column).cast("timestamp_ntz")
    )
    joined = _with_effective_version(
        timestamped_facts,
        versions.filter(~is_intraday),
        key,
        to_month_bin,
        "_version",
        distinct,
    )
    if facts.schema[time_column].dataType != DateType():
        joined = _with_effective_version(
            joined, versions.filter(is_intraday), key, to_hour_bin, "_brief"
        )
        joined = joined.withColumn("_version", F.coalesce("_version", "_brief"))
    return joined.select(*facts.columns, "_version.*")
