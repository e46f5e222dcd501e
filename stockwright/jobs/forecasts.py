"""Forecast jobs and the run log that makes every stored forecast traceable.

The log has three append-only tables, each written once per run: fitted series with their
predictions, per-series settings and holdout errors, and batch metadata.
"""

import logging
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.calendar import (
    HolidayCalendar,
    us_federal_holidays,
    us_trading_calendar,
    timestamp_ntz_literal,
)
from stockwright.functions.demand_model import ModelSettings
from stockwright.jobs.runs import Run, open_job
from stockwright.operators import forecasting
from stockwright.operators.accuracy import compare_runs
from stockwright.operators.demand import HOLDOUT_DAYS
from stockwright.operators.fitting import (
    HORIZON_DAYS,
    ForecastSettings,
    has_yearly_terms,
    materialize_for_fitting,
)
from stockwright.operators.forecasting import DEFAULT_TOP_N
from stockwright.plans.network import SupplyNetwork
from stockwright.session import run_in_parallel
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY
from stockwright.sources.store import Store

log = logging.getLogger(__name__)

FORECAST = "demand_forecast"
FIT_LOG = "forecast_log_fits"
SERIES_LOG = "forecast_log_series"
BATCH_LOG = "forecast_log_batches"


class NoForecastError(RuntimeError):
    """Raised when every series was too short or could not be fitted."""


def _series(
    network: SupplyNetwork, settings: ForecastSettings, cutoff: date | None = None
) -> DataFrame:
    demand = (
        network.demand.filter(F.col("demand_date") <= cutoff)
        if cutoff
        else network.demand
    )
    return forecasting.select_active_series(demand, network.skus, settings.top_n)


def read_log_entries(store: Store, table: str, *runs: Run) -> DataFrame:
    """Read the entries for the given runs from a log table."""
    return store.table(table).read([run.id for run in runs])


def fit_and_log(
    store: Store,
    series: DataFrame,
    settings: ForecastSettings,
    run: Run,
    is_issued: bool = False,
) -> None:
    """Fit the series once and append the run to the log. Idempotent for a given run ID."""
    fits = forecasting.fit_models(series, settings).withColumn(
        "model_run_id", F.lit(run.id)
    )
    store.table(FIT_LOG).append_once(run.id, fits)
    fits = read_log_entries(store, FIT_LOG, run)
    batch = fits.agg(
        F.lit(run.id).alias("model_run_id"),
        F.count("*").alias("series_count"),
        F.count_if(F.col("status") != "fitted").alias("skipped_series"),
        F.lit(settings.horizon_days).alias("horizon_days"),
        F.lit(settings.holdout_days).alias("holdout_days"),
        F.lit(settings.top_n).cast("int").alias("top_n"),
        F.lit(settings.model.interval_width).alias("interval_width"),
        F.lit(getattr(settings.holidays, "__name__", "custom")).alias("holidays"),
        F.lit(is_issued).alias("is_issued"),
        F.lit(float(settings.model.changepoint_prior_scale)).alias(
            "changepoint_prior_scale"
        ),
        F.lit(float(settings.model.changepoint_range)).alias("changepoint_range"),
        F.lit(settings.seasonal_models).alias("seasonal_models"),
    )
    audit_columns = {
        "run_at": timestamp_ntz_literal(run.at),
        "external_run_id": F.lit(run.external_id).cast("string"),
    }
    entries = {
        SERIES_LOG: forecasting.build_run_log_records(fits, settings, run.id),
        BATCH_LOG: batch,
    }
    run_in_parallel(
        store.spark,
        [
            partial(
                store.table(name).append_once, run.id, df.withColumns(audit_columns)
            )
            for name, df in entries.items()
        ],
    )


def issue_forecast(
    store: Store, series: DataFrame, settings: ForecastSettings, run: Run
) -> DataFrame:
    """Fit, log and publish a forecast. If all series are skipped, raise and keep the old one."""
    fit_and_log(store, series, settings, run, is_issued=True)
    batch = read_log_entries(store, BATCH_LOG, run).first()
    log.info(
        "Run %s skipped %d of %d series",
        run.id,
        batch.skipped_series,
        batch.series_count,
    )
    if batch.skipped_series == batch.series_count:
        raise NoForecastError(f"run {run.id} forecast nothing; {SERIES_LOG} says why")
    return store.publish(
        FORECAST,
        forecasting.get_horizon_predictions(read_log_entries(store, FIT_LOG, run)),
    )


def store_forecast(
    network: SupplyNetwork,
    store: Store,
    settings: ForecastSettings,
    run: Run,
    cutoff: date | None = None,
) -> DataFrame:
    """Issue a forecast for the network's active series, using demand up to ``cutoff`` if given."""
    return issue_forecast(store, _series(network, settings, cutoff), settings, run)


def forecast_top_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_n: int | None = DEFAULT_TOP_N,
    horizon_days: int = HORIZON_DAYS,
    holdout_days: int = HOLDOUT_DAYS,
    model: ModelSettings = ModelSettings(),
    holidays: HolidayCalendar = us_federal_holidays,
    cutoff: date | None = None,
    external_run_id: str | None = None,
) -> DataFrame:
    """Store a forecast with an 80% prediction interval for the top series by recent demand."""
    network, store = open_job(spark, data_dir, out_dir)
    settings = ForecastSettings(top_n, horizon_days, holdout_days, model, holidays)
    return store_forecast(
        network, store, settings, Run(external_id=external_run_id), cutoff
    )


def forecast_all_series(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    top_n: int | None = None,
    horizon_days: int = HORIZON_DAYS,
    holdout_days: int = HOLDOUT_DAYS,
    model: ModelSettings = ModelSettings(),
    holidays: HolidayCalendar = us_federal_holidays,
    cutoff: date | None = None,
    external_run_id: str | None = None,
) -> DataFrame:
    """Store a forecast with an 80% prediction interval for every series with recent demand."""
    network, store = open_job(spark, data_dir, out_dir)
    settings = ForecastSettings(top_n, horizon_days, holdout_days, model, holidays)
    return store_forecast(
        network, store, settings, Run(external_id=external_run_id), cutoff
    )


def forecast_run_log(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    external_run_id: str | None = None,
) -> DataFrame:
    """Fit and log every active series without publishing a forecast; return the log records."""
    network, store = open_job(spark, data_dir, out_dir)
    settings = ForecastSettings()
    run = Run(external_id=external_run_id)
    fit_and_log(store, _series(network, settings), settings, run)
    return read_log_entries(store, SERIES_LOG, run).drop(
        "holdout_units", "run_at", "external_run_id"
    )


def degrading_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit every active series, then list the last week's logged models with MAPE above 30%."""
    network, store = open_job(spark, data_dir, out_dir)
    settings = ForecastSettings()
    fit_and_log(store, _series(network, settings), settings, Run())
    degrading_df = forecasting.find_degrading_models(
        store.read(SERIES_LOG), datetime.now()
    )
    return degrading_df.select(
        "model_run_id", *SKU_WAREHOUSE_KEY, "abc_class", "mape", "wape", "mean_bias"
    )


def log_trials(
    store: Store, series: DataFrame, *trial_settings: ForecastSettings
) -> list[Run]:
    """Fit the same materialized series with each configuration, logging one run per trial."""
    runs = [Run() for _ in trial_settings]
    run_in_parallel(
        store.spark,
        [
            partial(fit_and_log, store, series, *trial)
            for trial in zip(trial_settings, runs)
        ],
    )
    return runs


def _run_experiment(
    store: Store, series: DataFrame, *trial_settings: ForecastSettings
) -> DataFrame:
    """Log a baseline run and a candidate run, and compare them per series."""
    baseline, candidate = runs = log_trials(store, series, *trial_settings)
    records = read_log_entries(store, SERIES_LOG, *runs).filter(
        F.col("status") == "fitted"
    )
    return compare_runs(records, baseline.id, candidate.id, shared=["holdout_units"])


def seasonality_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit each series that has yearly terms as non-seasonal, and compare the holdout errors.

    A positive ``wape_change`` means that the seasonal model is more accurate.
    """
    network, store = open_job(spark, data_dir, out_dir)
    settings = ForecastSettings()
    seasonal_series = materialize_for_fitting(
        _series(network, settings).filter(has_yearly_terms(settings))
    )
    comparison = _run_experiment(
        store, seasonal_series, settings, replace(settings, seasonal_models=False)
    )
    return comparison.select(
        *SKU_WAREHOUSE_KEY,
        "holdout_units",
        "baseline_wape",
        "candidate_wape",
        "wape_change",
    )


def trading_calendar_experiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit each series with Black Friday and quarter ends as holidays, and compare the errors.

    A negative change means that modelling the trading peaks improves the forecast.
    """
    network, store = open_job(spark, data_dir, out_dir)
    federal_settings = ForecastSettings()
    trading_settings = replace(federal_settings, holidays=us_trading_calendar)
    series = materialize_for_fitting(_series(network, federal_settings))
    comparison = _run_experiment(store, series, federal_settings, trading_settings)
    return comparison.drop("baseline_run_id", "candidate_run_id")
