"""Tests for the command-line interface."""

from datetime import date

import pytest

from stockwright import cli
from stockwright.functions.calendar import us_trading_calendar
from stockwright.functions.demand_model import ModelSettings
from stockwright.jobs import serving
from stockwright.operators.vendors import Weights
from stockwright.plans.network import business_day
from stockwright.sources.store import Store
from tests.support import assert_rows_equal


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    return lambda *args: cli.main(args)


def parse_command_line(command):
    return cli.build_parser().parse_args(command.split())


def test_options_are_typed_and_business_day_defaults_to_today():
    options = parse_command_line("daily_refresh --data-dir in --top-n all")
    assert (options.top_n, options.as_of, options.out_dir) == (None, None, None)
    assert business_day() == date.today()
    assert parse_command_line(
        "score_vendors --data-dir in --weights 1,0,0,.5"
    ).weights == Weights(1, 0, 0, 0.5)


def test_forecast_command_parses_holiday_calendar_and_model_settings():
    command = "forecast_all_series --data-dir in --model interval_width=0.9 --holidays "
    options = parse_command_line(command + "us_trading_calendar")
    assert (options.holidays, options.model) == (
        us_trading_calendar,
        ModelSettings(0.05, 0.9),
    )
    with pytest.raises(SystemExit):
        parse_command_line(command + "lunar")


def test_help_lists_commands():
    assert "Store OTIF and fill rates" in cli.build_parser().format_help()


def test_data_dir_is_required():
    with pytest.raises(SystemExit):
        parse_command_line("otif_summary")


def test_superseded_directories_are_listed_for_cleanup(spark, out_dir):
    for _ in range(3):
        Store(spark, out_dir).publish("numbers", spark.range(1))
    counts_df = (
        serving.stored_folders(spark, out_dir).groupBy("table_name", "in_use").count()
    )
    assert_rows_equal(counts_df, [("numbers", True, 1), ("numbers", False, 2)])


def test_published_views_expose_latest_marts_to_other_sessions(
    spark, run, out_dir, tmp_path
):
    spark.sql(f"CREATE DATABASE reporting LOCATION '{tmp_path / 'reporting'}'")
    for row_count in (1, 2):
        Store(spark, out_dir).publish("mart_numbers", spark.range(row_count))
        run("publish_views", "--out-dir", out_dir, "--database", "reporting")
        assert spark.newSession().table("reporting.mart_numbers").count() == row_count


def test_stored_mart_can_be_queried_with_sql(
    spark, run, awkward_dir, out_dir, tmp_path, capsys
):
    dir_args = ("--data-dir", awkward_dir, "--out-dir", out_dir)
    run("otif_summary", *dir_args, "--show", "1")
    assert "otif_rate" in capsys.readouterr().out
    spark.catalog.dropTempView("mart_otif")
    statement = "SELECT sum(shipment_count) = (SELECT count(*) FROM stg_shipments) a FROM mart_otif"
    run("sql", *dir_args, "--statement", statement, "--save", str(tmp_path / "answer"))
    assert_rows_equal(spark.read.parquet(str(tmp_path / "answer")), [(True,)])
