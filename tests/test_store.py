"""Tests that table writes are atomic and do not rewrite unchanged data."""

import json
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stockwright.session import run_in_parallel
from stockwright.sources.files import Location
from stockwright.sources.schemas import MissingInputError
from stockwright.sources.store import Store
from tests.support import assert_rows_equal, create_df


@pytest.fixture
def table(spark, out_dir):
    return Store(spark, out_dir).table("numbers")


def test_missing_table_raises_unless_fallback_schema_is_given(table):
    with pytest.raises(MissingInputError):
        table.read()
    assert table.read(if_missing="id bigint").dtypes == [("id", "bigint")]


def test_overwriting_table_from_itself_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(2))
    snapshot_df = table.read()
    old_folders = list(table.folders().values())
    table.replace(snapshot_df.selectExpr("id + 10 AS id"), mark=5)
    assert_rows_equal(table.read(), [(10,), (11,)])
    assert_rows_equal(snapshot_df, [(0,), (1,)])
    assert (table.mark(), table.unused_folders()) == (5, old_folders)


def test_failed_write_preserves_previous_rows_and_mark(spark, table):
    table.replace(spark.range(2), mark=1)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            spark.range(9).filter(F.assert_true(F.col("id") < 8, "disk full").isNull()),
            2,
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert table.mark() == 1


def test_concurrent_appends_commit_each_entry_exactly_once(spark, out_dir):
    def append_entry(task_id):
        entry_id = task_id % 8
        Store(spark, out_dir).table("log").append_once(
            str(entry_id), spark.range(entry_id, entry_id + 1)
        )

    run_in_parallel(spark, [partial(append_entry, task_id) for task_id in range(12)])
    assert_rows_equal(Store(spark, out_dir).read("log"), spark.range(8))


def test_replace_months_overwrites_only_given_partitions(spark, table):
    schema = "day date, units int"
    may, june, july = (date(2025, month, 9) for month in (5, 6, 7))
    table.replace_months(
        create_df(spark, schema, [(may, 1), (june, 1), (july, 1), (None, 1)]), "day"
    )
    may_folder = table.folders()["2025-05-01"]
    table.replace_months(
        create_df(spark, schema, [(june, 2), (None, 2)]), "day", ["2025-07-01"]
    )
    assert_rows_equal(table.read(), [(may, 1), (june, 2), (None, 2)])
    assert table.folders()["2025-05-01"] == may_folder


def test_upserts_compact_small_layers_without_rewriting_base_layer(spark, table):
    table.add_layer(
        spark.range(100).selectExpr("id", "0 AS batch"), ["id"], 0, upsert=True
    )
    (base_layer,) = table.folders().items()
    for batch_id in range(1, 9):
        table.add_layer(
            create_df(spark, "id bigint, batch int", [(batch_id % 2, batch_id)]),
            ["id"],
            batch_id,
            upsert=True,
        )
        assert base_layer in table.folders().items() and len(table.folders()) <= 3
    assert_rows_equal(
        table.read(), [(0, 8), (1, 7), *[(key, 0) for key in range(2, 100)]]
    )


@pytest.mark.parametrize("versions", [1, 2, 3, 64, 1000])
def test_latest_version_lookup_uses_few_existence_checks(table, monkeypatch, versions):
    versions_dir = Path(table.location.path, "versions")
    versions_dir.mkdir(parents=True)
    for version in range(1, versions + 1):
        (versions_dir / f"{version:010d}.json").write_text(
            json.dumps({"mark": version})
        )
    exists_calls = []
    original_exists = Location.exists
    monkeypatch.setattr(
        Location,
        "exists",
        lambda location: exists_calls.append(location) or original_exists(location),
    )
    monkeypatch.delattr(Location, "names")
    assert table.mark() == versions and len(exists_calls) <= 20
