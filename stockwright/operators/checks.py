"""Declarative data quality checks, with operators to count failures and list failed records."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import null_as_false
from stockwright.operators.relational import (
    with_label_columns,
    prefilter_by_keys,
    union_by_name,
)
from stockwright.sources.schemas import find_missing_columns
from stockwright.sources.scratch import materialize


@dataclass(frozen=True)
class Check:
    """A named data quality check on a column.

    ``fails_when`` is a row-level SQL predicate; a null result does not count as a failure. If it
    is omitted, the check tests the column for uniqueness.
    """

    name: str
    column: str
    fails_when: str | None = None


def not_null(*columns: str) -> list[Check]:
    """Return a not-null check for each column."""
    return [Check("not_null", name, f"{name} IS NULL") for name in columns]


def unique(column: str) -> Check:
    """Return a check that the column's non-null values are unique."""
    return Check("unique", column)


def primary_key_checks(column: str) -> list[Check]:
    """Return the not-null and uniqueness checks for a primary key column."""
    return [*not_null(column), unique(column)]


def accepted_values(column: str, *values: str) -> Check:
    """Return a check that every non-null value exactly matches one of ``values``."""
    return Check(
        "accepted_values", column, f"{column} NOT IN ({', '.join(map(repr, values))})"
    )


def in_range(column: str, low: float, high: float) -> Check:
    """Return a check that every non-null value is between ``low`` and ``high``, inclusive."""
    return Check("in_range", column, f"{column} NOT BETWEEN {low} AND {high}")


def find_check_failures(rows: DataFrame, check: Check) -> DataFrame:
    """Return the failed rows or, for a uniqueness check, duplicate values and their ``row_count``."""
    if check.fails_when:
        return rows.filter(check.fails_when)
    counts = rows.groupBy(check.column).agg(F.count("*").alias("row_count"))
    return counts.filter(F.col(check.column).isNotNull() & (F.col("row_count") > 1))


def _any_check_fails(checks: Sequence[Check]) -> Column:
    return F.expr(" OR ".join(f"({check.fails_when})" for check in checks))


def _unpivot_failure_counts(
    rows: DataFrame, count_exprs: Mapping[Check, str]
) -> DataFrame:
    stack_args = ", ".join(
        f"{c.column!r}, {c.name!r}, {expr}" for c, expr in count_exprs.items()
    )
    return rows.selectExpr(
        f"stack({len(count_exprs)}, {stack_args}) AS (column_name, check_name, failure_count)"
    )


def run_checks(
    tables: Mapping[str, DataFrame], suites: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per table and check, with its ``failure_count`` and ``passed`` flag.

    All row-level checks on a table share one scan; only uniqueness checks require a shuffle.
    """
    table_results = []
    for name, rows in tables.items():
        row_check_exprs = {
            c: f"count_if({c.fails_when})" for c in suites[name] if c.fails_when
        }
        failure_counts = (
            [_unpivot_failure_counts(rows, row_check_exprs)] if row_check_exprs else []
        )
        failure_counts += [
            _unpivot_failure_counts(
                find_check_failures(rows, check), {check: "count(*)"}
            )
            for check in suites[name]
            if check not in row_check_exprs
        ]
        table_results.append(
            with_label_columns(union_by_name(failure_counts), table_name=name)
        )
    return union_by_name(table_results).withColumn(
        "passed", F.col("failure_count") == 0
    )


def _serialize_failed_records(
    failed_rows: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Serialize each failed record to JSON, emitting one row per check that it fails."""
    failure_exprs = (
        f"if({c.fails_when or 'true'}, ({c.column!r}, {c.name!r}), NULL)"
        for c in checks
    )
    return failed_rows.selectExpr(
        f"inline(array_compact(array({', '.join(failure_exprs)}))) AS (column_name, check_name)",
        "to_json(struct(*), map('ignoreNullFields', 'false')) AS record",
    )


def list_failures(
    tables: Mapping[str, DataFrame], suites: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per failure counted by :func:`run_checks`, with the failed ``record``."""
    table_results = []
    for name, rows in tables.items():
        row_checks = [check for check in suites[name] if check.fails_when]
        failures = (
            [
                _serialize_failed_records(
                    rows.filter(_any_check_fails(row_checks)), row_checks
                )
            ]
            if row_checks
            else []
        )
        failures += [
            _serialize_failed_records(find_check_failures(rows, check), [check])
            for check in suites[name]
            if check not in row_checks
        ]
        table_results.append(
            with_label_columns(union_by_name(failures), table_name=name)
        )
    return union_by_name(table_results)


def split_by_rules(
    rows: DataFrame, rules: Sequence[Check]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into valid and invalid; invalid rows list their violations in ``broken_rules``."""
    rules = sorted(rules, key=lambda rule: rule.name)
    is_invalid = _any_check_fails(rules)
    broken_rules = F.concat_ws(
        ",", *[F.when(F.expr(rule.fails_when), rule.name) for rule in rules]
    )
    return rows.filter(~null_as_false(is_invalid)), rows.filter(is_invalid).withColumn(
        "broken_rules", broken_rules
    )


def _find_duplicate_candidates(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return a superset of the rows with duplicate keys, shuffling only short key hashes.

    Rows are grouped by the first key column as well as the hash. If that column is a date, hash
    collisions are limited to keys from the same day, however much history the table accumulates.
    """
    hashed = rows.withColumn("_key_hash", F.hash(*key))
    group_columns = [key[0], "_key_hash"]
    counts = hashed.groupBy(*group_columns).agg(F.count("*").alias("row_count"))
    duplicate_hashes = materialize(
        counts.filter(F.col("row_count") > 1).select(*group_columns)
    )
    return prefilter_by_keys(hashed, duplicate_hashes).drop("_key_hash")


def find_duplicate_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the duplicated non-null keys. ``distinct_rows`` is 1 if a key's rows are identical.

    Only candidate duplicates are compared, and a distinct count is avoided because it would
    shuffle them twice. One aggregation resolves every key with exactly two rows or only identical
    rows, so only the few remaining keys need a second pass to count their distinct rows.
    """
    candidates = _find_duplicate_candidates(rows.dropna(subset=list(key)), key)
    value_columns = [name for name in rows.columns if name not in key]
    conflict_exprs = [
        f"min({c}) != max({c}) OR count({c}) NOT IN (0, count(*))"
        for c in value_columns
    ]
    duplicates = materialize(
        candidates.groupBy(*key)
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"if({' OR '.join(conflict_exprs) or 'false'}, 2L, 1L)").alias(
                "distinct_rows"
            ),
        )
        .filter(F.col("row_count") > 1)
    )
    is_resolved = (F.col("row_count") == 2) | (F.col("distinct_rows") == 1)
    unresolved_keys = duplicates.filter(~is_resolved).select(*key)
    if unresolved_keys.isEmpty():
        return duplicates
    exact_counts = (
        candidates.groupBy(*rows.columns)
        .agg(F.count("*").alias("row_count"))
        .join(materialize(unresolved_keys), list(key), "left_semi")
        .groupBy(*key)
        .agg(F.sum("row_count").alias("row_count"), F.count("*").alias("distinct_rows"))
    )
    return duplicates.filter(is_resolved).unionByName(exact_counts)


def find_orphan_ids(
    facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the fact table foreign keys, including null, that have no matching dimension row.

    ``dimensions`` is keyed by ID column. Facts are aggregated per ID before the anti join to avoid
    join key skew. If a dimension is small enough, Spark filters out its IDs during the scan instead.
    """

    def find_unmatched_ids(table: str, column: str) -> DataFrame:
        id_counts = facts[table].groupBy(column).count()
        unmatched = id_counts.join(dimensions[column], column, "left_anti").toDF(
            "missing_id", "row_count"
        )
        return with_label_columns(unmatched, table_name=table, column_name=column)

    return union_by_name(
        find_unmatched_ids(table, column)
        for table, rows in facts.items()
        for column in dimensions
        if column in rows.columns
    )


def check_table_shape(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return one row reporting whether the table is non-empty and has all required columns."""
    missing = find_missing_columns(rows, required)
    return rows.agg(
        F.count("*").alias("row_count"),
        F.lit(",".join(missing)).alias("missing_columns"),
        ((F.count("*") > 0) & F.lit(not missing)).alias("passed"),
    )
