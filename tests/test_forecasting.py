"""Tests for demand forecasting: synthetic signals, holdout accuracy, and forecast storage and logging jobs."""

import math
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stockwright.functions.demand_model import (
    ModelSettings,
    calendar_effects,
    fit_series,
)
from stockwright.jobs import forecasts
from stockwright.jobs.runs import Run
from stockwright.operators import fitting, forecasting
from stockwright.operators.fitting import ForecastSettings
from stockwright.plans import demand_planning, reordering
from stockwright.plans.network import SupplyNetwork
from stockwright.sources.store import Store
from tests.support import assert_rows_equal, index_by_key, write_tables

FIRST_DAY, DAYS = date(2024, 1, 1), 731
LAST_DAY = FIRST_DAY + timedelta(DAYS - 1)
WEEKDAY_EFFECTS = [12, 8, 4, 0, 6, -14, -16]


def date_at_offset(offset):
    return FIRST_DAY + timedelta(offset)


def yearly_wave(t):
    return (200 + t / 5) * (
        1 + 0.4 * math.sin(2 * math.pi * t / 365.25) + WEEKDAY_EFFECTS[t % 7] / 100
    )


def quarter_end_rush(t):
    return (
        200 if f"{date_at_offset(t):%m%d}" in ("0331", "0630", "0930", "1231") else 50
    )


# Maps each synthetic SKU to (true demand on day t, day offsets that have demand records).
SYNTHETIC_SERIES = {
    "rising": (lambda t: 40 + t / 2 + WEEKDAY_EFFECTS[t % 7], range(DAYS)),
    "bent": (lambda t: 100 + max(t - 400, 0), range(DAYS)),
    "seasonal": (yearly_wave, range(DAYS)),
    "festive": (
        lambda t: 300 if f"{date_at_offset(t):%m%d}" == "1225" else 100,
        range(DAYS),
    ),
    "quarterly": (quarter_end_rush, range(DAYS)),
    "constant": (lambda t: 7, range(DAYS)),
    "zero": (lambda t: 0, range(DAYS)),
    "returns": (lambda t: -5, range(DAYS)),
    "60 days": (lambda t: 9, range(DAYS - 60, DAYS)),
    "59 days": (lambda t: 9000, range(DAYS - 59, DAYS)),
    "395 days": (lambda t: 9, range(DAYS - 395, DAYS)),
    "394 days": (lambda t: 9, range(DAYS - 394, DAYS)),
    "idle 90": (lambda t: 9, range(DAYS - 90)),
    "idle 91": (lambda t: 9, range(DAYS - 91)),
}
SEASONAL_SKUS = ["seasonal", "zero", "returns", "395 days", "394 days"]
FITTED_SKUS = SYNTHETIC_SERIES.keys() - {"59 days", "idle 91"}


def write_synthetic_series(data_dir, sku_ids=SYNTHETIC_SERIES, holdout_factor=1):
    demand_rows = [
        (
            date_at_offset(t),
            sku,
            "W",
            round(SYNTHETIC_SERIES[sku][0](t))
            * (holdout_factor if t >= DAYS - 30 else 1),
        )
        for sku in sku_ids
        for t in SYNTHETIC_SERIES[sku][1]
    ]
    sku_rows = [
        {"sku_id": sku, "seasonality_flag": True, "abc_class": "A"}
        for sku in SEASONAL_SKUS
    ]
    return write_tables(
        data_dir, {"fact_demand_daily": demand_rows, "dim_skus": sku_rows}
    )


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    return write_synthetic_series(tmp_path_factory.mktemp("planted"))


@pytest.fixture(scope="module")
def forecast(spark, planted_dir):
    return forecasts.forecast_all_series(spark, planted_dir).collect()


@pytest.fixture(scope="module")
def parts(spark, planted_dir):
    return (
        demand_planning.demand_decomposition(spark, planted_dir)
        .toPandas()
        .groupby("sku_id")
    )


def test_active_series_with_enough_history_get_30_day_forecast(forecast):
    expected = [
        (sku, date_at_offset(t)) for sku in FITTED_SKUS for t in range(DAYS, DAYS + 30)
    ]
    assert_rows_equal([(row.sku_id, row.forecast_date) for row in forecast], expected)
    assert all(row.yhat_lower <= row.yhat <= row.yhat_upper for row in forecast)
    (run_id,) = {row.model_run_id for row in forecast}
    assert re.fullmatch("[0-9a-f]{12}", run_id)


@pytest.mark.parametrize("name", sorted(FITTED_SKUS - {"idle 90"}))
def test_forecast_extrapolates_synthetic_signal(forecast, name):
    true_demand, _ = SYNTHETIC_SERIES[name]
    for row in (row for row in forecast if row.sku_id == name):
        assert row.yhat == pytest.approx(
            true_demand((row.forecast_date - FIRST_DAY).days), rel=0.02
        )


def test_top_n_forecasts_match_full_run(spark, planted_dir, forecast):
    top_df = forecasts.forecast_top_series(spark, planted_dir, top_n=3).drop(
        "model_run_id"
    )
    assert set(top_df.collect()) == {
        row[:-1] for row in forecast if row.sku_id in ("bent", "rising")
    }


def test_holdout_does_not_leak_into_training(spark, planted_dir, tmp_path):
    predictions = [
        demand_planning.forecast_holdout(spark, data_dir).drop("actual_units")
        for data_dir in (
            planted_dir,
            write_synthetic_series(tmp_path, holdout_factor=50),
        )
    ]
    assert_rows_equal(*predictions)


def test_models_beat_naive_baseline_with_calibrated_intervals(spark, sample_dir):
    baseline_df = (
        demand_planning.dense_demand_series(spark, sample_dir)
        .where((F.col("segment") == "train") & (F.col("ds") > LAST_DAY - timedelta(58)))
        .groupBy("sku_id", "warehouse_id")
        .agg(F.avg("y").alias("naive"))
    )
    holdout = demand_planning.forecast_holdout(spark, sample_dir)
    holdout = holdout.join(baseline_df, ["sku_id", "warehouse_id"]).toPandas()
    actual = holdout.actual_units
    assert (holdout.yhat - actual).abs().sum() < (holdout.naive - actual).abs().sum()
    assert 0.72 < actual.between(holdout.yhat_lower, holdout.yhat_upper).mean() < 0.88


def test_logged_metrics_match_holdout_errors(spark, awkward_dir):
    dense_df = demand_planning.dense_demand_series(spark, awkward_dir)
    demand_by_key = index_by_key(
        dense_df.where("segment = 'holdout'"), "sku_id", "warehouse_id", "ds"
    )
    holdout_by_series = defaultdict(list)
    for row in demand_planning.forecast_holdout(spark, awkward_dir).collect():
        assert row.actual_units == demand_by_key[row[:3]].y
        assert -math.inf < row.yhat_lower <= row.yhat <= row.yhat_upper < math.inf
        holdout_by_series[row[:2]].append(
            (row.actual_units, row.yhat - row.actual_units)
        )

    def compute_metrics(observations):
        pct_errors = [abs(error) / units for units, error in observations if units > 0]
        total_units = sum(units for units, _ in observations)
        errors = np.array([error for _, error in observations])
        return (
            len(observations),
            np.mean(pct_errors) if pct_errors else None,
            np.abs(errors).sum() / total_units if total_units > 0 else None,
            errors.mean() if observations else None,
        )

    records = forecasts.forecast_run_log(spark, awkward_dir).collect()
    assert {record.status for record in records} == {"fitted", "skipped"}
    for record in records:
        assert (record.status == "fitted") == (record[:2] in holdout_by_series)
        assert_rows_equal(
            [record[-4:]], [compute_metrics(holdout_by_series.get(record[:2], []))]
        )


def test_run_log_records_every_batch_with_its_settings(spark, planted_dir, out_dir):
    log_df = forecasts.forecast_run_log(
        spark, planted_dir, out_dir, external_run_id="nightly"
    )
    columns = [
        "sku_id",
        "status",
        "abc_class",
        "seasonality_mode",
        "yearly_seasonality",
    ]
    expected = [
        ("59 days", "skipped", "?", "additive", False),
        ("60 days", "fitted", "?", "additive", False),
        ("394 days", "fitted", "A", "multiplicative", False),
        ("395 days", "fitted", "A", "multiplicative", True),
    ]
    assert_rows_equal(log_df.where("sku_id LIKE '% days'").select(columns), expected)

    options = {"top_n": 2, "horizon_days": 5, "holdout_days": 0}
    assert (
        forecasts.forecast_top_series(spark, planted_dir, out_dir, **options).count()
        == 10
    )
    store = Store(spark, out_dir)
    batches_df = store.read(forecasts.BATCH_LOG)
    assert_rows_equal(
        batches_df.select(
            *options, "series_count", "skipped_series", "external_run_id"
        ),
        [(None, 30, 30, 13, 1, "nightly"), (2, 5, 0, 2, 0, None)],
    )
    assert store.read(forecasts.SERIES_LOG).count() == 15


def test_batch_logging_is_idempotent(spark, planted_dir, out_dir):
    store = Store(spark, out_dir)
    run = Run(datetime(2025, 12, 31, 6))
    for _ in range(2):
        forecasts.store_forecast(
            SupplyNetwork(spark, planted_dir), store, ForecastSettings(), run
        )
    log_df = store.read(forecasts.SERIES_LOG)
    assert (store.read(forecasts.BATCH_LOG).count(), log_df.count()) == (1, 13)
    for days_later, expected in ((7, [("quarterly",)]), (8, [])):
        degrading_df = forecasting.find_degrading_models(
            log_df, run.at + timedelta(days_later), mape_limit=0.02
        )
        assert_rows_equal(degrading_df.select("sku_id"), expected)


def test_degrading_models_are_logged_models_above_mape_threshold(
    spark, awkward_dir, out_dir
):
    degrading_df = forecasts.degrading_models(spark, awkward_dir, out_dir)
    records = (
        Store(spark, out_dir)
        .read(forecasts.SERIES_LOG)
        .select(degrading_df.columns)
        .collect()
    )
    assert 0 < degrading_df.count() < len(records)
    assert_rows_equal(
        degrading_df, [record for record in records if (record.mape or 0) > 0.3]
    )


def test_empty_forecast_raises_and_preserves_previous_forecast(
    spark, tmp_path, out_dir
):
    previous_df = forecasts.forecast_all_series(
        spark, write_synthetic_series(tmp_path / "a", ["60 days"]), out_dir
    )
    with pytest.raises(forecasts.NoForecastError):
        forecasts.forecast_all_series(
            spark, write_synthetic_series(tmp_path / "b", ["59 days"]), out_dir
        )
    assert_rows_equal(Store(spark, out_dir).read(forecasts.FORECAST), previous_df)


def test_fit_failure_does_not_affect_other_series_in_batch(monkeypatch):
    def fake_fit_series(history, effects, *_):
        if (history == 2).any():
            raise np.linalg.LinAlgError
        level = np.where(history[:, -1:] == 3, np.inf, history[:, -1:])
        return {"yhat": level * np.ones(effects.values.shape[1])}

    monkeypatch.setattr(fitting, "fit_series", fake_fit_series)
    common_fields = dict(
        zip(fitting._FIT_GROUP_COLUMNS, [20000, 70, False, False]),
        kept_days=2,
        past_days=1,
    )
    batch = pa.RecordBatch.from_pylist(
        [common_fields | {"units": [n] * 70} for n in (1, 2, 3, 4)]
    )
    fitted = fitting._fit_record_batch(batch, ForecastSettings(), ["yhat"])
    assert fitted["yhat"].to_pylist() == [[1, 1], [], [], [4, 4]]
    assert fitted["units"].to_pylist() == [[1], [2], [3], [4]]


@pytest.mark.parametrize("days", [56, 112])
def test_trend_slope_is_recovered_from_short_history(days):
    true_demand = 50 + 0.5 * np.arange(days)
    history = true_demand * np.random.default_rng(days).normal(1, 0.3, (100, days))
    effects = calendar_effects(np.arange(days + 30), [], yearly=False)
    trend = fit_series(history, effects, False, ModelSettings())["trend"]
    assert (trend[:, -1] - trend[:, -2]).mean() == pytest.approx(0.5, rel=0.2)


def test_prediction_interval_uses_full_training_history():
    history = np.full((1, 700), 100.0)
    history[0, :400] += np.random.default_rng(0).normal(0, 20, 400)
    fitted = fit_series(
        history, calendar_effects(np.arange(701), [], False), False, ModelSettings()
    )
    assert fitted["yhat_upper"][0, -1] - fitted["yhat_lower"][0, -1] > 30


def test_seasonality_experiment_favors_yearly_terms(spark, planted_dir, out_dir):
    results_by_sku = index_by_key(
        forecasts.seasonality_experiment(spark, planted_dir, out_dir), "sku_id"
    )
    assert results_by_sku.keys() == set(SEASONAL_SKUS) - {"394 days"}
    assert results_by_sku["zero"][2:] == (0, None, None, None)
    assert results_by_sku["returns"][2:] == (-150, None, None, None)
    *_, baseline_wape, candidate_wape, wape_change = results_by_sku["seasonal"]
    assert baseline_wape < 0.01 and wape_change == candidate_wape - baseline_wape > 0.1
    assert Store(spark, out_dir).read(forecasts.BATCH_LOG).count() == 2


def test_trading_calendar_improves_only_series_with_quarter_end_peaks(
    spark, planted_dir
):
    comparison_df = forecasts.trading_calendar_experiment(spark, planted_dir)
    assert_rows_equal(
        comparison_df.where("wape_change < -0.05").select("sku_id"), [("quarterly",)]
    )
    assert comparison_df.where("wape_change > 0.01").isEmpty()


def test_backtest_fold_matches_holdout_on_demand_as_of_cutoff(spark, tmp_path):
    sku_ids = ["rising", "bent", "seasonal", "quarterly"]
    cutoff = LAST_DAY - timedelta(60)
    full_dir = write_synthetic_series(tmp_path / "now", sku_ids)
    truncated_dir = str(tmp_path / "then")
    network = SupplyNetwork(spark, full_dir)
    truncated_df = network.demand.where(F.col("demand_date") <= cutoff)
    truncated_df.write.parquet(f"{truncated_dir}/fact_demand_daily.parquet")
    network.raw("dim_skus").write.parquet(f"{truncated_dir}/dim_skus.parquet")

    holdout = demand_planning.forecast_holdout(spark, truncated_dir).toPandas()
    naive = {
        sku: np.mean(
            [round(SYNTHETIC_SERIES[sku][0](DAYS - 91 - t)) for t in range(28)]
        )
        for sku in sku_ids
    }
    holdout["class"] = np.where(holdout.sku_id == "seasonal", "A", "?")
    holdout["week"] = [
        ((ds - cutoff).days + 29) // 7 + 1 for ds in holdout.forecast_date
    ]
    expected = []
    for key, group in holdout.groupby(["class", "week"]):
        actual = group.actual_units
        errors = [group.yhat - actual, group.sku_id.map(naive) - actual]
        in_interval = actual.between(group.yhat_lower, group.yhat_upper)
        wapes = [error.abs().sum() / actual.sum() for error in errors]
        expected.append(
            (*key, len(group), *wapes, errors[0].mean(), in_interval.mean())
        )
    backtest_df = demand_planning.forecast_backtest(spark, full_dir)
    earliest_fold_df = backtest_df.where(
        F.col("holdout_start") == cutoff - timedelta(29)
    )
    assert_rows_equal(earliest_fold_df.drop("holdout_start"), expected)


def test_reorder_points_use_forecast_mean_and_holdout_rmse(spark, awkward_dir):
    key_columns = ["sku_id", "warehouse_id"]
    mean_forecast = (
        forecasts.forecast_all_series(spark, awkward_dir)
        .toPandas()
        .groupby(key_columns)
        .yhat.mean()
    )
    holdout = (
        demand_planning.forecast_holdout(spark, awkward_dir)
        .toPandas()
        .set_index(key_columns)
    )
    rmse = ((holdout.yhat - holdout.actual_units) ** 2).groupby(
        key_columns
    ).mean() ** 0.5
    reorder_points = index_by_key(
        reordering.forecast_reorder_points(spark, awkward_dir), *key_columns
    )
    inputs = index_by_key(reordering.optimizer_inputs(spark, awkward_dir), *key_columns)
    assert reorder_points.keys() == inputs.keys() and inputs.keys() - set(
        mean_forecast.index
    )
    for key, (_, _, mean, std, lead_time, _, _, service_level, _) in inputs.items():
        if key in mean_forecast:
            mean, std = max(mean_forecast[key], 0), rmse[key]
        row, expected = reorder_points[key], None
        if lead_time >= 0:
            expected = (
                mean * lead_time
                + NormalDist().inv_cdf(service_level) * math.sqrt(lead_time) * std
            )
        is_comparable = None not in (row.inventory_position, expected)
        assert_rows_equal([(row.reorder_point_forecast,)], [(expected,)])
        assert row.needs_reorder_by_forecast == (
            is_comparable and row.inventory_position < expected
        )


def test_decomposition_is_additive_for_every_series(parts):
    assert parts.groups.keys() == SYNTHETIC_SERIES.keys()
    for sku, components in parts:
        history = components[components.segment != "forecast"]
        assert history.y.sum() == sum(
            round(SYNTHETIC_SERIES[sku][0](t)) for t in SYNTHETIC_SERIES[sku][1]
        )
        assert np.allclose(
            components.trend
            + components.weekly
            + components.yearly
            + components.holiday,
            components.yhat,
        )
        assert np.allclose(history.yhat + history.residual, history.y)


def test_decomposition_recovers_synthetic_components(parts):
    linear, piecewise, holiday, seasonal = (
        parts.get_group(sku).set_index("ds").sort_index()
        for sku in ("rising", "bent", "festive", "seasonal")
    )
    assert (
        np.allclose(linear.weekly[:7], WEEKDAY_EFFECTS, atol=0.2)
        and not linear.is_changepoint.any()
    )
    assert (
        abs(piecewise.slope_change.idxmax() - date_at_offset(400)).days < 25
        and piecewise.is_changepoint.any()
    )
    assert holiday.holiday[date(2025, 12, 25)] == pytest.approx(200, rel=0.05)
    assert (seasonal.yearly / seasonal.trend).max() == pytest.approx(0.4, abs=0.02)


def test_demand_shifts_report_changepoint_once_and_ignore_stable_series(
    spark, planted_dir
):
    shifts_df = demand_planning.demand_shifts(spark, planted_dir)
    (shift,) = shifts_df.collect()
    assert (
        shift.sku_id == "bent" and abs(shift.shift_date - date_at_offset(400)).days < 25
    )
    assert shift.slope_change == pytest.approx(1, abs=0.1)


def test_demand_shifts_detect_recent_changepoints_and_ignore_discontinued_skus(
    spark, tmp_path
):
    changepoints = (400, 620, 670)
    demand_rows = [
        (date_at_offset(t), str(cp), "W", 100 + max(t - cp, 0))
        for cp in changepoints
        for t in range(DAYS)
    ]
    demand_rows += [(date_at_offset(t), "discontinued", "W", 100) for t in range(400)]
    data_dir = write_tables(
        tmp_path, {"fact_demand_daily": demand_rows, "dim_skus": []}
    )
    shifts = demand_planning.demand_shifts(spark, data_dir).orderBy("sku_id").collect()
    assert [shift.sku_id for shift in shifts] == list(map(str, changepoints))
    for shift, cp in zip(shifts, changepoints):
        assert abs(shift.shift_date - date_at_offset(cp)).days < 25
        assert shift.slope_change == pytest.approx(1, rel=0.2)
