"""Each type of data quality check detects injected errors and passes valid rows."""

import json
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockwright.jobs.intake import quality_report, quarantine_bad_rows
from stockwright.operators import checks
from stockwright.operators.check_suites import ROW_RULES
from stockwright.operators.relational import filter_by_allowed_values
from stockwright.plans.audit import failed_check_rows, table_contract_check
from stockwright.sources.extracts import read_source
from stockwright.sources.store import Store
from tests.support import assert_rows_equal, index_by_key, create_df, write_tables


def test_report_counts_match_failures_for_each_check(spark):
    values = [
        ("a", "A", 0),
        ("a", "a", 1),
        ("a", None, 2),
        (None, "B", None),
        (None, "", -1),
    ]
    df = create_df(spark, "id string, class string, share int", values)
    suite = [
        *checks.primary_key_checks("id"),
        checks.accepted_values("class", "A", "B"),
        checks.in_range("share", 0, 1),
        checks.unique("share"),
    ]
    failure_counts = [2, 1, 2, 2, 0]
    assert [
        checks.find_check_failures(df, check).count() for check in suite
    ] == failure_counts
    expected = [
        ("t", check.column, check.name, n, n == 0)
        for check, n in zip(suite, failure_counts)
    ]
    assert_rows_equal(checks.run_checks({"t": df}, {"t": suite}), expected)
    failures = checks.list_failures({"t": df}, {"t": suite}).collect()
    expected_failures = [
        (check.column, check.name, record.asDict())
        for check in suite
        for record in checks.find_check_failures(df, check).collect()
    ]
    assert_rows_equal(
        [(*row[1:3], json.loads(row.record)) for row in failures], expected_failures
    )


def test_failed_row_counts_match_quality_report(spark, awkward_dir):
    failed_df = quality_report(spark, awkward_dir).where("NOT passed").drop("passed")
    assert_rows_equal(
        failed_check_rows(spark, awkward_dir).groupBy(failed_df.columns[:3]).count(),
        failed_df,
    )


def test_distinguishes_conflicting_rows_from_exact_duplicates(spark):
    units_by_id = {
        "single": [1],
        "copies": [1, 1, 1],
        "nulls": [None, None],
        "half null": [1, None],
        "two of three": [1, 2, 2],
        "all differ": [1, 2, None],
    }
    df = create_df(
        spark,
        "id string, units int",
        [(key, n) for key in units_by_id for n in units_by_id[key]],
    )
    expected = [
        (key, len(units), len(set(units)))
        for key, units in units_by_id.items()
        if len(units) > 1
    ]
    assert_rows_equal(checks.find_duplicate_keys(df, ["id"]), expected)


@pytest.mark.parametrize(
    "limit", [100, 2, 0], ids=["listed", "in a bitmap", "too many"]
)
def test_duplicate_detection_ignores_null_keys_at_any_broadcast_limit(
    spark, monkeypatch, limit
):
    monkeypatch.setattr("stockwright.operators.relational.MAX_BROADCAST_KEYS", limit)
    schema = "day int, id string, units int"
    key_cols = ["day", "id"]
    values = [
        (1, "a", 1),
        (1, "A", 1),
        (2, "a", 1),
        (1, "b", 2),
        (1, "b", None),
        (1, "c", 3),
    ]
    values += [
        (None, "a", 1),
        (1, None, 1),
        (None, None, None),
        (1, "", 1),
        (1, "c", 4),
    ] * 2
    expected = [(1, "", 2, 1), (1, "b", 2, 2), (1, "c", 3, 2)]
    assert_rows_equal(
        checks.find_duplicate_keys(create_df(spark, schema, values), key_cols), expected
    )
    assert_rows_equal(
        checks.find_duplicate_keys(create_df(spark, schema, []), key_cols), []
    )


def test_hash_collisions_are_not_reported_as_duplicates(spark):
    df = spark.range(300_000).selectExpr("1 AS day", "md5(string(id)) AS id")
    assert df.select(F.hash("day", "id")).distinct().count() < 300_000
    assert_rows_equal(checks.find_duplicate_keys(df, ["day", "id"]), [])


def test_values_are_shuffled_only_for_candidate_duplicate_keys(spark, monkeypatch):
    plans = []
    original_materialize = checks.materialize

    def capture_plan_and_materialize(input_df):
        plans.append(input_df._jdf.queryExecution().executedPlan().toString())
        return original_materialize(input_df)

    monkeypatch.setattr(checks, "materialize", capture_plan_and_materialize)
    df = create_df(
        spark, "day int, id string, units int", [(1, "a", 1), (1, "a", 2), (1, "b", 3)]
    )
    assert_rows_equal(checks.find_duplicate_keys(df, ["day", "id"]), [(1, "a", 2, 2)])
    (comparison_plan,) = [plan for plan in plans if "partial_min(units" in plan]
    assert re.search(
        r"partial_min\(units.*BroadcastHashJoin.*LeftSemi", comparison_plan, re.DOTALL
    )


def test_contract_check_reports_missing_empty_and_incomplete_tables_without_raising(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path, {"dim_skus": [], "dim_vendors": [{"vendor_id": "V"}] * 2}
    )
    warehouses = pd.DataFrame(
        {"warehouse_id": ["W"], "region": "N", "capacity_units": 1, "extra": 1}
    )
    warehouses.to_parquet(tmp_path / "dim_warehouses.parquet")
    (tmp_path / "fact_shipments.parquet").mkdir()
    report = index_by_key(
        table_contract_check(spark, data_dir), "contract_name", "table_name"
    )
    assert len(report) == 9
    assert report["raw", "dim_vendors"][2:] == (2, "", True)
    assert report["raw", "dim_skus"][2:] == (0, "", False)
    missing_warehouse_cols = "location_lat,location_lon,warehouse_name"
    assert report["raw", "dim_warehouses"][2:] == (1, missing_warehouse_cols, False)
    assert (
        not report["raw", "fact_orders"].passed
        and not report["raw", "fact_shipments"].passed
    )
    missing_scoring_cols = "actual_lead_time_avg,actual_lead_time_std,late_arrival_rate"
    assert report["vendor_scoring", "dim_vendors"][2:] == (
        2,
        missing_scoring_cols,
        False,
    )


def test_union_of_clean_and_quarantined_rows_equals_input(
    spark, small_dir, awkward_dir, out_dir
):
    quarantine_bad_rows(spark, small_dir, out_dir)
    quarantine_bad_rows(spark, awkward_dir, out_dir)
    store = Store(spark, out_dir)
    for table, rules in ROW_RULES.items():
        clean_df, quarantine_df = store.read(f"clean_{table}"), store.read(
            f"quarantine_{table}"
        )
        assert_rows_equal(
            clean_df.union(quarantine_df.drop("broken_rules")),
            read_source(spark, awkward_dir, table),
        )
        violated_rules = {
            name
            for row in quarantine_df.collect()
            for name in row.broken_rules.split(",")
        }
        assert violated_rules == {rule.name for rule in rules}


def test_filter_drops_nulls_and_empty_allowlist_matches_no_rows(spark):
    df = create_df(spark, "region string", [("N",), ("n",), (None,)])
    assert [
        filter_by_allowed_values(df, region=allowed).count()
        for allowed in (None, ["N"], [])
    ] == [2, 1, 0]
