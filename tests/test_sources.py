"""Tests for reading source extracts, CSV round trips and checkpoint storage."""

import math
from contextlib import ExitStack
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stockwright.jobs.intake import export_csv_samples, load_policies
from stockwright.plans import demand_planning, staged
from stockwright.plans.network import SupplyNetwork
from stockwright.sources import scratch
from stockwright.sources.csv_files import read_csv, write_csv
from stockwright.sources.extracts import read_source
from stockwright.sources.schemas import ERP_TABLES, MissingInputError
from stockwright.sources.scratch import (
    CHECKPOINT_DIR_SETTING,
    materialize,
    get_checkpoint_dir,
    working_tables,
)
from stockwright.sources.store import Store
from stockwright.streaming.live_tables import stream_weekly_demand
from tests.support import assert_rows_equal, create_df, run_sql, settings, write_tables


def test_error_names_missing_table_or_column(spark, tmp_path):
    with pytest.raises(MissingInputError, match="dim_warehouses"):
        read_source(spark, str(tmp_path), "dim_warehouses")
    pd.DataFrame({"sku_id": ["S"]}).to_parquet(
        tmp_path / "stockout_cost_overrides.parquet"
    )
    with pytest.raises(MissingInputError, match="stockout_penalty_per_unit"):
        read_source(spark, str(tmp_path), "stockout_cost_overrides")


@pytest.mark.parametrize(
    "query", [demand_planning.demand_history, stream_weekly_demand]
)
def test_batch_and_streaming_queries_raise_on_missing_column(spark, tmp_path, query):
    demand_data = {
        "demand_date": [date(2025, 3, 9)],
        "sku_id": "S",
        "warehouse_id": "W",
    }
    pd.DataFrame(demand_data).to_parquet(tmp_path / "fact_demand_daily.parquet")
    with pytest.raises(MissingInputError, match="units_demanded"):
        query(spark, str(tmp_path))


def test_pandas_extract_is_cast_to_declared_schema(spark, tmp_path):
    demand_pdf = pd.DataFrame(
        {
            "units_demanded": pd.Series([3], dtype="int32"),
            "demand_date": pd.Series([datetime(2025, 3, 9)], dtype="datetime64[ns]"),
            "sku_id": "S",
            "warehouse_id": "W",
            "remark": "not declared",
        }
    )
    demand_pdf.to_parquet(tmp_path / "fact_demand_daily.parquet")
    assert_rows_equal(
        staged.stage_demand(spark, str(tmp_path)), [(date(2025, 3, 9), "S", "W", 3)]
    )
    weekly_df = stream_weekly_demand(spark, str(tmp_path))
    assert_rows_equal(weekly_df, [("S", "W", date(2025, 3, 3), 1, 3)])


def test_reads_table_partitioned_by_date(spark, awkward_dir, tmp_path):
    recent_df = SupplyNetwork(spark, awkward_dir).demand.where(
        F.col("demand_date") > date(2025, 12, 27)
    )
    recent_df.write.partitionBy("demand_date").parquet(
        str(tmp_path / "fact_demand_daily.parquet")
    )
    assert_rows_equal(read_source(spark, str(tmp_path), "fact_demand_daily"), recent_df)


def test_nan_is_staged_as_null(spark, tmp_path):
    input_dir = write_tables(
        tmp_path, {"dim_skus": [{"sku_id": "S", "unit_cost": math.nan}]}
    )
    assert staged.stage_skus(spark, input_dir).first().unit_cost is None


def test_missing_forecast_table_is_read_as_empty(spark, awkward_dir, tmp_path):
    series_df = demand_planning.forecast_series_index(spark, str(tmp_path))
    assert series_df.isEmpty()
    assert (
        series_df.dtypes
        == demand_planning.forecast_series_index(spark, awkward_dir).dtypes
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings covering CSV parsing edge cases.
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        '"a"',
        "a,b",
        "\\",
        '\\"',
        "\\N",
        "null",
        "#1",
        "\t a \t",
    ]
    texts += ["a\nb", "a\r\nb", "a\rb", "\n", "\r", "end\r\n", "﻿a", "\0", "大 🙂", " "]
    rows = [(text, None, None) for text in texts]
    rows += [
        ("x", 0.1 + 0.2, datetime(2025, 3, 9, 2, 30, 1, 123456)),
        ("y", -math.inf, None),
    ]
    schema = "text string, number double, moment timestamp_ntz"
    write_csv(create_df(spark, schema, rows), str(tmp_path / "rows"))
    assert_rows_equal(read_csv(spark, str(tmp_path / "rows"), schema), rows)


def test_sample_export_writes_first_rows_and_overwrites_previous_export(
    spark, awkward_dir, out_dir
):
    export_csv_samples(spark, awkward_dir, out_dir, sample_rows=3)
    skus_df = export_csv_samples(spark, awkward_dir, out_dir, sample_rows=40)
    assert_rows_equal(skus_df, read_source(spark, awkward_dir, "dim_skus"))
    for table in ERP_TABLES:
        expected = run_sql(
            awkward_dir, f"SELECT * FROM {table} ORDER BY ALL NULLS LAST LIMIT 40"
        )
        assert_rows_equal(
            Store(spark, out_dir).read(f"sample_{table}"), expected.fetchall()
        )


@pytest.fixture
def policy_dir(tmp_path):
    """Write policy CSVs with CRLF line endings, as in a spreadsheet export."""
    files = {
        "service_level_targets": (
            "abc_class,target_service_level,stockout_penalty_per_unit\r\nA,0.99,9\r\nD,0.6,\r\n"
        ),
        "stockout_cost_overrides": "sku_id,stockout_penalty_per_unit\r\nown,70.5\r\nblank,\r\n",
    }
    for table, text in files.items():
        (tmp_path / f"{table}.csv").write_bytes(text.encode())
    class_by_sku = {"own": "A", "blank": "A", "other": "B"}
    skus = [
        {"sku_id": sku, "abc_class": abc_class}
        for sku, abc_class in class_by_sku.items()
    ]
    return write_tables(tmp_path, {"dim_skus": skus})


def test_load_policies_resolves_policies_and_reports_failed_checks(
    spark, policy_dir, out_dir
):
    expected = [
        ("own", "A", 0.99, 70.5, "override"),
        ("blank", "A", 0.99, 9.0, "class"),
        ("other", "B", 0.95, 5.0, "default"),
    ]
    assert_rows_equal(
        load_policies(spark, policy_dir, out_dir, policy_dir=policy_dir), expected
    )
    failed_df = Store(spark, out_dir).read("policy_quality_report").where("NOT passed")
    assert_rows_equal(
        failed_df.groupBy("check_name").count(),
        [("accepted_values", 1), ("not_null", 2)],
    )


def test_policy_file_in_input_dir_overrides_built_in_policy(spark, policy_dir):
    assert_rows_equal(
        SupplyNetwork(spark, policy_dir).service_levels,
        [("A", 0.99, 9.0), ("D", 0.6, None)],
    )


def test_duplicate_policy_key_is_reported_and_does_not_duplicate_skus(
    spark, policy_dir, out_dir
):
    with Path(policy_dir, "stockout_cost_overrides.csv").open("ab") as file:
        file.write(b"own,80\r\n")
    resolved_df = load_policies(spark, policy_dir, out_dir, policy_dir=policy_dir)
    assert_rows_equal(
        resolved_df.where("sku_id = 'own'").select("stockout_penalty_per_unit"),
        [(80.0,)],
    )
    report_df = Store(spark, out_dir).read("policy_quality_report")
    assert report_df.where("check_name = 'unique' AND NOT passed").count() == 1


@pytest.mark.parametrize("text", ["sku,penalty\nS,1\n", "sku_id,penalty\nS,much\n"])
def test_read_csv_raises_on_header_or_type_mismatch(spark, tmp_path, text):
    (tmp_path / "policy.csv").write_text(text)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(
            spark, str(tmp_path / "policy.csv"), "sku_id string, penalty double"
        ).collect()


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize_temp:
        temp_df = materialize_temp(spark.range(3))
        files = [Path(uri.removeprefix("file://")) for uri in temp_df.inputFiles()]
        result = materialize(temp_df)
        assert all(file.exists() for file in files)
    assert files and not any(file.exists() for file in files)
    assert result.count() == 3


def test_overlapping_writes_restore_shuffle_cleanup_setting(spark):
    setting = scratch._SHUFFLE_CLEANUP_SETTING
    with settings(spark, {setting: "false"}), ExitStack() as stack:
        with scratch._shuffle_cleanup_enabled(spark):
            stack.enter_context(scratch._shuffle_cleanup_enabled(spark))
        assert spark.conf.get(setting) == "true"
        stack.close()
        assert spark.conf.get(setting) == "false"


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=context, conf={CHECKPOINT_DIR_SETTING: "hdfs:///scratch"}
    )
    assert get_checkpoint_dir(configured_spark) == "hdfs:///scratch"
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
