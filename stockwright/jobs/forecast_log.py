"""Queries over the forecast run log. No models are fitted, and only scoring writes output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs.forecasts import BATCH_LOG, FIT_LOG, SERIES_LOG
from stockwright.jobs.runs import open_job
from stockwright.operators import accuracy, forecasting
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY, MissingInputError
from stockwright.sources.staging import stage_forecast
from stockwright.sources.store import Store

ISSUED_ACCURACY = "issued_forecast_accuracy"

_SETTING_COLUMNS = ("seasonality_mode", "yearly_seasonality", "changepoint_prior_scale")


def read_run_entries(store: Store, table: str, *run_ids: str) -> DataFrame:
    """Read the given runs from a log table. Raises ``MissingInputError`` for an unknown run."""
    log_table = store.table(table)
    if unknown_ids := set(run_ids) - log_table.folders().keys():
        raise MissingInputError(
            f"{log_table.location.path} has no run {', '.join(sorted(unknown_ids))}"
        )
    return log_table.read(run_ids)


def compare_runs(
    spark: SparkSession, out_dir: str, *, baseline_run_id: str, candidate_run_id: str
) -> DataFrame:
    """Compare the holdout errors of two logged runs for every SKU-warehouse pair in either run."""
    records = read_run_entries(
        Store(spark, out_dir), SERIES_LOG, baseline_run_id, candidate_run_id
    )
    return accuracy.compare_run_records(records, baseline_run_id, candidate_run_id)


def restore_forecast(spark: SparkSession, out_dir: str, *, run_id: str) -> DataFrame:
    """Return a logged run's original forecast, joined with the model settings of each series."""
    store = Store(spark, out_dir)
    forecast = forecasting.get_horizon_predictions(
        read_run_entries(store, FIT_LOG, run_id)
    )
    settings = read_run_entries(store, SERIES_LOG, run_id).select(
        *SKU_WAREHOUSE_KEY, *_SETTING_COLUMNS
    )
    return forecast.join(settings, SKU_WAREHOUSE_KEY).select(
        *forecast.columns, *_SETTING_COLUMNS
    )


def list_degrading_models(
    spark: SparkSession, out_dir: str, *, until: datetime | None = None
) -> DataFrame:
    """List the models logged in the last week whose holdout MAPE is above 30%."""
    records = Store(spark, out_dir).read(SERIES_LOG)
    return forecasting.find_degrading_models(records, until or datetime.now())


def score_forecasts(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Score every issued forecast against subsequent actual demand and store the results.

    Runs that were logged but never issued, such as experiments, are excluded.
    """
    network, store = open_job(spark, data_dir, out_dir)
    issued_runs = store.read(BATCH_LOG).filter("is_issued").select("model_run_id")
    fits = store.read(FIT_LOG).join(issued_runs, "model_run_id", "left_semi")
    forecast = stage_forecast(forecasting.get_horizon_predictions(fits))
    return store.publish(
        ISSUED_ACCURACY, accuracy.compute_accuracy_by_run(forecast, network.demand)
    )
