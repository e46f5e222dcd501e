"""Model promotion: issue a production forecast with the settings of the best logged run."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.accuracy import wape
from stockwright.functions.calendar import CALENDARS, us_trading_calendar
from stockwright.functions.demand_model import ModelSettings
from stockwright.jobs.forecast_log import read_run_entries
from stockwright.jobs.forecasts import (
    BATCH_LOG,
    FIT_LOG,
    issue_forecast,
    log_trials,
    store_forecast,
)
from stockwright.jobs.runs import Run, open_job
from stockwright.operators.fitting import ForecastSettings, materialize_for_fitting
from stockwright.operators.forecasting import (
    select_active_series,
    get_shared_holdout_predictions,
)
from stockwright.sources.store import Store

log = logging.getLogger(__name__)

_DEFAULT_SETTINGS = ForecastSettings()

# The default settings, followed by the challenger configurations.
CANDIDATE_SETTINGS = (
    _DEFAULT_SETTINGS,
    replace(_DEFAULT_SETTINGS, holidays=us_trading_calendar),
    replace(_DEFAULT_SETTINGS, seasonal_models=False),
    replace(
        _DEFAULT_SETTINGS,
        model=ModelSettings(changepoint_prior_scale=0.5, changepoint_range=0.9),
    ),
)


class IncomparableRunsError(ValueError):
    """Raised when no series and holdout date is common to all of the compared runs."""


def load_run_settings(store: Store, run_id: str) -> ForecastSettings:
    """Load the settings of a logged run. Custom holiday calendars cannot be restored."""
    batch = read_run_entries(store, BATCH_LOG, run_id).first()
    if batch.holidays not in CALENDARS:
        raise ValueError(f"run {run_id} used the unknown calendar {batch.holidays}")
    model = ModelSettings(
        batch.changepoint_prior_scale, batch.interval_width, batch.changepoint_range
    )
    scope_args = batch.top_n, batch.horizon_days, batch.holdout_days
    return ForecastSettings(
        *scope_args, model, CALENDARS[batch.holidays], batch.seasonal_models
    )


def rank_runs(
    spark: SparkSession, out_dir: str, *, run_ids: Sequence[str]
) -> DataFrame:
    """Rank logged runs by pooled holdout WAPE, lowest first, breaking ties by ``run_ids`` order.

    Only series and dates with a holdout prediction in every run are counted, so a run cannot
    improve its rank by skipping series that are hard to forecast.
    """
    run_ids = list(dict.fromkeys(run_ids))
    run_id_col = F.col("model_run_id")
    fits = read_run_entries(Store(spark, out_dir), FIT_LOG, *run_ids)
    return (
        get_shared_holdout_predictions(fits, len(run_ids))
        .groupBy(run_id_col)
        .agg(
            F.count("*").alias("observation_count"),
            wape("actual_units", "yhat").alias("wape"),
        )
        .orderBy(F.round("wape", 9), F.array_position(F.lit(run_ids), run_id_col))
    )


def promote_best_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    *,
    run_ids: Sequence[str],
    all_series: DataFrame | None = None,
) -> DataFrame:
    """Issue a forecast from current demand using the settings of the best run in ``run_ids``.

    Python callers that already have the current series for all active SKU-warehouse pairs can pass
    them as ``all_series``. They are reused if the best run has no ``top_n`` limit.
    """
    network, store = open_job(spark, data_dir, out_dir)
    if not (best_run := rank_runs(spark, out_dir, run_ids=run_ids).first()):
        raise IncomparableRunsError(
            f"the runs {', '.join(run_ids)} share no held-out day"
        )
    log.info(
        "Promoting the settings of run %s, with a WAPE of %s",
        best_run.model_run_id,
        best_run.wape,
    )
    settings = load_run_settings(store, best_run.model_run_id)
    if all_series is not None and settings.top_n is None:
        return issue_forecast(store, all_series, settings, Run())
    return store_forecast(network, store, settings, Run())


def forecast_with_best_settings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate the default settings against three challengers, and issue a forecast with the best.

    Returns the forecast joined with the settings that produced it.
    """
    network, store = open_job(spark, data_dir, out_dir)
    series = materialize_for_fitting(
        select_active_series(network.demand, network.skus, top_n=None)
    )
    run_ids = [run.id for run in log_trials(store, series, *CANDIDATE_SETTINGS)]
    forecast = promote_best_run(
        spark, data_dir, store.root.path, run_ids=run_ids, all_series=series
    )
    setting_columns = "holidays", "seasonal_models", "changepoint_prior_scale"
    batches = store.read(BATCH_LOG).select("model_run_id", *setting_columns)
    return forecast.join(batches, "model_run_id").select(
        *forecast.columns, *setting_columns
    )
