"""Tests for model promotion: the next forecast is published with the best experiment run's settings."""

from dataclasses import replace
from itertools import groupby
from unittest.mock import Mock

import pytest

from stockwright.functions.calendar import us_trading_calendar
from stockwright.jobs import forecasts, promotion
from stockwright.jobs.runs import Run
from stockwright.operators import fitting, forecasting
from stockwright.plans.network import SupplyNetwork
from stockwright.sources.store import Store
from tests.support import assert_rows_equal
from tests.test_forecasting import date_at_offset, write_synthetic_series


def test_promotes_trading_calendar_when_demand_peaks_at_quarter_end(
    spark, tmp_path, out_dir
):
    data_dir = write_synthetic_series(
        tmp_path / "in", ["quarterly", "constant", "59 days"]
    )
    published_df = promotion.forecast_with_best_settings(spark, data_dir, out_dir)
    settings_df = published_df.select(
        "holidays", "seasonal_models", "changepoint_prior_scale"
    )
    assert_rows_equal(settings_df, [("us_trading_calendar", True, 0.05)] * 60)

    store = Store(spark, out_dir)
    expected_df = forecasts.forecast_all_series(
        spark, data_dir, holidays=us_trading_calendar
    )
    assert_rows_equal(
        store.read(forecasts.FORECAST).drop("model_run_id"),
        expected_df.drop("model_run_id"),
    )

    trials = store.read(forecasts.BATCH_LOG).filter("NOT is_issued").collect()
    ranked = promotion.rank_runs(
        spark, out_dir, run_ids=[run.model_run_id for run in trials]
    )
    best, *others = ranked = ranked.collect()
    assert best.wape < 0.5 * others[0].wape and {
        run.observation_count for run in ranked
    } == {60}
    loaded_settings = {
        promotion.load_run_settings(store, run.model_run_id) for run in ranked
    }
    assert loaded_settings == set(promotion.CANDIDATE_SETTINGS)


def test_promotion_rejects_incomparable_runs_and_unknown_calendars(
    spark, tmp_path, out_dir
):
    data_dir = write_synthetic_series(tmp_path / "in", ["constant"])
    store = Store(spark, out_dir)
    (earlier_run, later_run), base_settings = (
        Run(),
        Run(),
    ), promotion.CANDIDATE_SETTINGS[0]
    forecasts.store_forecast(
        SupplyNetwork(spark, data_dir),
        store,
        base_settings,
        earlier_run,
        cutoff=date_at_offset(600),
    )
    custom_calendar_settings = replace(base_settings, holidays=lambda year: {})
    forecasts.store_forecast(
        SupplyNetwork(spark, data_dir), store, custom_calendar_settings, later_run
    )

    with pytest.raises(promotion.IncomparableRunsError):
        promotion.promote_best_run(
            spark, data_dir, out_dir, run_ids=[earlier_run.id, later_run.id]
        )
    with pytest.raises(ValueError, match="unknown calendar"):
        promotion.promote_best_run(spark, data_dir, out_dir, run_ids=[later_run.id])
    assert store.read(forecasts.FORECAST).first().model_run_id == later_run.id


def test_series_are_built_once_for_trials_and_published_forecast(
    spark, tmp_path, out_dir, monkeypatch
):
    daily_series_spy = Mock(wraps=forecasting.daily_series)
    monkeypatch.setattr(forecasting, "daily_series", daily_series_spy)
    data_dir = write_synthetic_series(tmp_path / "in", ["rising", "59 days"])
    assert promotion.forecast_with_best_settings(spark, data_dir, out_dir).count() == 30
    assert daily_series_spy.call_count == 1
    batches_df = Store(spark, out_dir).read(forecasts.BATCH_LOG)
    assert_rows_equal(
        batches_df.select("is_issued", "series_count"), [(False, 2)] * 4 + [(True, 2)]
    )


def test_promoted_run_respects_top_n_when_all_series_are_passed(
    spark, tmp_path, out_dir
):
    data_dir = write_synthetic_series(tmp_path / "in", ["rising", "constant"])
    run = Run()
    network = SupplyNetwork(spark, data_dir)
    top_n_settings = replace(promotion.CANDIDATE_SETTINGS[0], top_n=1)
    forecasts.store_forecast(network, Store(spark, out_dir), top_n_settings, run)
    series_df = forecasting.select_active_series(
        network.demand, network.skus, top_n=None
    )
    published_df = promotion.promote_best_run(
        spark, data_dir, out_dir, run_ids=[run.id], all_series=series_df
    )
    assert_rows_equal(published_df.select("sku_id"), [("rising",)] * 30)


def test_runs_are_ranked_on_overlapping_days_without_exploding_before_shuffle(
    spark, out_dir, capsys
):
    # run ID -> SKU -> (holdout start offset, daily forecast errors against an actual demand of 10).
    holdouts = {
        "early": {
            "both": (0, [9, 9, 1, 2]),
            "failed": (0, [9]),
            "apart": (0, [9]),
            "a": (0, [9]),
        },
        "late": {
            "both": (2, [0, 1, 9]),
            "failed": (0, []),
            "apart": (1, [9]),
            "b": (0, [9]),
        },
    }
    schema = (
        "model_run_id string, sku_id string, warehouse_id string, holdout_start date"
    )
    schema += ", actual_units array<bigint>"
    schema += "".join(
        f", {column} array<double>" for column in forecasting.PREDICTION_COLUMNS
    )
    for run_id, holdouts_by_sku in holdouts.items():
        fit_rows = []
        for sku, (start_offset, errors) in holdouts_by_sku.items():
            yhat = [10.0 + error for error in errors] + [500.0] * bool(errors)
            fit_rows.append(
                (
                    run_id,
                    sku,
                    "W",
                    date_at_offset(start_offset),
                    [10] * len(errors),
                    yhat,
                    yhat,
                    yhat,
                )
            )
        fit_log = Store(spark, out_dir).table(forecasts.FIT_LOG)
        fit_log.append_once(run_id, spark.createDataFrame(fit_rows, schema))

    ranked_df = promotion.rank_runs(spark, out_dir, run_ids=list(holdouts))
    ranked_df.explain()
    assert "Generate" not in capsys.readouterr().out.split("Window", 1)[1]
    assert ranked_df.collect() == [("late", 2, 1 / 20), ("early", 2, 3 / 20)]


def test_materialized_series_are_clustered_by_fit_group(spark, monkeypatch):
    monkeypatch.setattr(fitting, "_SERIES_PER_FILE", 100)
    series_df = spark.range(420, numPartitions=8).selectExpr(
        "id",
        "date_from_unix_date(int(id % 7)) AS first_date",
        "90 - id % 7 AS days",
        "id % 2 = 0 AS is_seasonal",
    )
    materialized_df = fitting.materialize_for_fitting(series_df)
    assert_rows_equal(materialized_df, series_df)
    rows_by_file = [
        spark.read.parquet(path).drop("id").collect()
        for path in materialized_df.inputFiles()
    ]
    assert max(map(len, rows_by_file)) <= 100
    assert sum(len(list(groupby(rows))) for rows in rows_by_file) < 14 + len(
        rows_by_file
    )
