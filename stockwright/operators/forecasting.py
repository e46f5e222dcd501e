"""Demand forecasting with one model per SKU-warehouse pair.

Spark selects the series, aggregates their demand records and collects each series into one row.
Models are fitted on the executors, and Spark then explodes and scores the predictions.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.accuracy import bias, mape, wape
from stockwright.functions.arithmetic import array_sum, null_as_false, fill_null
from stockwright.functions.calendar import timestamp_ntz_literal
from stockwright.functions.demand_model import CHANGEPOINTS, EFFECT_NAMES
from stockwright.functions.shift_model import SHIFT_OUTPUTS
from stockwright.operators.accuracy import MAPE_LIMIT, MONITORING_WINDOW_DAYS
from stockwright.operators.demand import (
    ACTIVE_DAYS,
    MIN_TRAINING_DAYS,
    daily_series,
    build_demand_arrays,
    select_top_series,
)
from stockwright.operators.fitting import ForecastSettings, with_model_outputs
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY
from stockwright.sources.scratch import materialize

PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")
COMPONENT_COLUMNS = ("trend", *EFFECT_NAMES, "slope_change")

# Number of highest-volume series to forecast in the daily run.
DEFAULT_TOP_N = 50

# Report a level or slope change if it shifts demand by this fraction within a year, or by the end
# of the series if sooner. This keeps a spike on the last day from counting as a trend change.
CHANGEPOINT_THRESHOLD = 0.1


def _with_sku_attributes(series: DataFrame, skus: DataFrame) -> DataFrame:
    """Add ABC class and seasonality. Unknown SKUs default to class ``?`` and non-seasonal."""
    return series.join(
        skus.select("sku_id", "abc_class", "is_seasonal"), "sku_id", "left"
    ).withColumns(
        {
            "abc_class": fill_null("abc_class", "?"),
            "is_seasonal": null_as_false("is_seasonal"),
        }
    )


def select_active_series(
    demand: DataFrame, skus: DataFrame, top_n: int | None
) -> DataFrame:
    """Select the series with recent demand records, optionally limited to the ``top_n`` largest."""
    top_series = (
        None if top_n is None else materialize(select_top_series(demand, top_n))
    )
    series = daily_series(demand, top_series, ["sku_id"]).filter(
        F.col("idle_days") <= ACTIVE_DAYS
    )
    return _with_sku_attributes(series, skus)


def fit_models(
    series: DataFrame, settings: ForecastSettings, carried: Sequence[str] = ()
) -> DataFrame:
    """Fit and predict each series from :func:`select_active_series`, training without the holdout.

    Seasonal SKUs use a multiplicative model and the rest an additive one. Returns one row per
    series with its ``status`` (``fitted``, ``skipped`` if too short, or ``failed``), the holdout
    ``actual_units``, and prediction arrays from ``holdout_start`` to the end of the horizon.
    ``carried`` lists additional columns to pass through.
    """
    holdout_days = settings.holdout_days
    series = series.withColumn(
        "is_seasonal", F.col("is_seasonal") & settings.seasonal_models
    )
    status = (
        F.when(F.size("yhat") > 0, "fitted")
        .when(F.col("days") < holdout_days + MIN_TRAINING_DAYS, "skipped")
        .otherwise("failed")
    )
    scored_days = F.least(F.size("yhat"), F.lit(holdout_days))
    mode = F.when(F.col("is_seasonal"), "multiplicative").otherwise("additive")
    return with_model_outputs(
        series, settings, PREDICTION_COLUMNS, F.lit(holdout_days)
    ).select(
        *SKU_WAREHOUSE_KEY,
        status.alias("status"),
        "abc_class",
        mode.alias("seasonality_mode"),
        "yearly_seasonality",
        F.date_add("first_date", F.col("days") - holdout_days).alias("holdout_start"),
        F.slice("units", -max(holdout_days, 1), scored_days).alias("actual_units"),
        *PREDICTION_COLUMNS,
        *carried,
    )


def _explode_by_day(fits: DataFrame, *columns: str) -> DataFrame:
    """Explode to one row per series and forecast date. ``actual_units`` is null after the holdout."""
    exploded_days = F.posexplode_outer(
        F.arrays_zip("actual_units", *PREDICTION_COLUMNS)
    )
    return fits.select("*", exploded_days.alias("offset", "day")).select(
        *columns, F.date_add("holdout_start", "offset").alias("forecast_date"), "day.*"
    )


def get_holdout_predictions(fits: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """Return the holdout predictions from :func:`fit_models` alongside the actual demand."""
    return _explode_by_day(fits, *SKU_WAREHOUSE_KEY, *carried).filter(
        F.col("actual_units").isNotNull()
    )


def get_shared_holdout_predictions(fits: DataFrame, run_count: int) -> DataFrame:
    """Return :func:`get_holdout_predictions` for the pairs and dates common to all given runs.

    Holdouts are contiguous, so their overlap follows from their start and end dates. This lets
    Spark shuffle and sort whole series instead of daily rows. Prediction intervals are dropped.
    """
    pair_window = Window.partitionBy(SKU_WAREHOUSE_KEY)
    holdout_length = F.size("actual_units")
    overlap_columns = {
        "runs": F.count("*").over(pair_window),
        "shared_from": F.max("holdout_start").over(pair_window),
        "shared_to": F.min(F.date_add("holdout_start", holdout_length - 1)).over(
            pair_window
        ),
    }
    empty_intervals = dict.fromkeys(
        ("yhat_lower", "yhat_upper"), F.array().cast("array<double>")
    )
    holdout_fits = fits.withColumns(
        empty_intervals | {"yhat": F.slice("yhat", 1, holdout_length)}
    )
    shared_fits = holdout_fits.withColumns(overlap_columns).filter(
        F.col("runs") == run_count
    )
    return (
        get_holdout_predictions(shared_fits, ["model_run_id", *overlap_columns])
        .filter(
            F.col("forecast_date").between(F.col("shared_from"), F.col("shared_to"))
        )
        .drop(*overlap_columns, *empty_intervals)
    )


def get_horizon_predictions(fits: DataFrame) -> DataFrame:
    """Return the logged fits' predictions for dates after the latest observed demand.

    Predictions are not clipped at 0, so a declining series may have a negative forecast.
    """
    in_horizon = F.col("actual_units").isNull() & F.col("yhat").isNotNull()
    return (
        _explode_by_day(fits, *SKU_WAREHOUSE_KEY, "model_run_id")
        .filter(in_horizon)
        .select(
            "forecast_date", *SKU_WAREHOUSE_KEY, *PREDICTION_COLUMNS, "model_run_id"
        )
    )


def compute_demand_outlook(fits: DataFrame) -> DataFrame:
    """Compute the mean daily forecast (floored at 0) and holdout RMSE for each series."""
    actual = F.col("actual_units")
    yhat = F.col("yhat")
    return (
        _explode_by_day(fits, *SKU_WAREHOUSE_KEY)
        .filter(yhat.isNotNull())
        .groupBy(SKU_WAREHOUSE_KEY)
        .agg(
            F.greatest(F.avg(F.when(actual.isNull(), yhat)), F.lit(0)).alias(
                "avg_daily_forecast"
            ),
            F.sqrt(F.avg((yhat - actual) ** 2)).alias("forecast_error"),
        )
    )


def build_run_log_records(
    fits: DataFrame, settings: ForecastSettings, run_id: str
) -> DataFrame:
    """Build one run log record per series with its model settings and holdout error metrics."""
    group_columns = [
        *SKU_WAREHOUSE_KEY,
        "status",
        "abc_class",
        "seasonality_mode",
        "yearly_seasonality",
    ]
    metrics = (
        _explode_by_day(fits, *group_columns)
        .groupBy(group_columns)
        .agg(
            F.count("actual_units").alias("observation_count"),
            mape("actual_units", "yhat").alias("mape"),
            wape("actual_units", "yhat").alias("wape"),
            bias("actual_units", "yhat").alias("mean_bias"),
            F.sum("actual_units").alias("holdout_units"),
        )
    )
    return metrics.select(
        *SKU_WAREHOUSE_KEY,
        F.lit(run_id).alias("model_run_id"),
        "status",
        "abc_class",
        "seasonality_mode",
        F.lit(float(settings.model.changepoint_prior_scale)).alias(
            "changepoint_prior_scale"
        ),
        F.lit(True).alias("weekly_seasonality"),
        "yearly_seasonality",
        F.lit(False).alias("daily_seasonality"),
        *metrics.columns[len(group_columns) :],
    )


def find_degrading_models(
    run_log: DataFrame,
    now: datetime,
    days: int = MONITORING_WINDOW_DAYS,
    mape_limit: float = MAPE_LIMIT,
) -> DataFrame:
    """Return run log records from the last ``days`` days whose holdout MAPE exceeds the limit."""
    is_recent = F.col("run_at").between(
        timestamp_ntz_literal(now - timedelta(days)), timestamp_ntz_literal(now)
    )
    return run_log.filter(is_recent & (F.col("mape") > mape_limit))


def _fit_full_history(
    demand: DataFrame,
    skus: DataFrame,
    settings: ForecastSettings,
    outputs: Sequence[str],
) -> DataFrame:
    """Return each pair's series with its ``mean`` and the model outputs for every day.

    This fit is for historical analysis. Each series ends at its last demand record so that trailing
    inactivity is not mistaken for a trend. Changepoints span the whole series so that recent trend
    changes are also detected.
    """
    series = _with_sku_attributes(
        build_demand_arrays(demand, dealt_by=["sku_id"]), skus
    )
    full_range_model = replace(
        settings.model, changepoint_range=CHANGEPOINTS / (CHANGEPOINTS + 1)
    )
    settings = replace(settings, model=full_range_model)
    fits = with_model_outputs(series, settings, outputs, past_days=F.col("days"))
    return fits.withColumn("mean", array_sum("units") / F.col("days"))


def _is_material_slope_change() -> Column:
    effective_days = F.least(F.col("days") - F.col("offset"), F.lit(365))
    return F.abs("slope_change") * effective_days > CHANGEPOINT_THRESHOLD * F.abs(
        "mean"
    )


def decompose_demand(
    demand: DataFrame, skus: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Decompose each pair's daily demand and forecast into model components.

    ``trend``, ``weekly``, ``yearly`` and ``holiday`` are in units and sum to ``yhat``; adding
    ``residual`` gives the actual demand ``y``. ``slope_change`` is the change in the trend's daily
    slope on that day, and ``is_changepoint`` flags material changes. ``segment`` is ``train``,
    ``holdout`` or ``forecast``. Series that are ``too_short`` to model, or whose fit ``failed``,
    fall back to their mean as a flat trend.
    """
    offset, days = F.col("offset"), F.col("days")
    segment = (
        F.when(days < settings.holdout_days + MIN_TRAINING_DAYS, "too_short")
        .when(~F.col("has_model"), "failed")
        .when(offset < days - settings.holdout_days, "train")
        .when(offset < days, "holdout")
        .otherwise("forecast")
    )
    yhat = sum(F.col(name) for name in ("trend", *EFFECT_NAMES))
    return (
        _fit_full_history(demand, skus, settings, COMPONENT_COLUMNS)
        .select(
            *SKU_WAREHOUSE_KEY,
            "first_date",
            "days",
            (F.size("trend") > 0).alias("has_model"),
            "mean",
            F.arrays_zip(F.col("units").alias("y"), *COMPONENT_COLUMNS).alias("by_day"),
        )
        .select("*", F.posexplode_outer("by_day").alias("offset", "day"))
        .select(
            *SKU_WAREHOUSE_KEY,
            F.date_add("first_date", offset).alias("ds"),
            segment.alias("segment"),
            "day.y",
            F.coalesce("day.trend", "mean").alias("trend"),
            *[
                fill_null(f"day.{name}", 0.0).alias(name)
                for name in COMPONENT_COLUMNS[1:]
            ],
            "mean",
            days,
            offset,
        )
        .withColumn("is_changepoint", _is_material_slope_change())
        .withColumns({"yhat": yhat, "residual": F.col("y") - yhat})
        .drop("mean", "days", "offset")
    )


def detect_demand_shifts(
    demand: DataFrame, skus: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Return one row per material shift in a pair's demand, with its ``shift_date`` and ``kind``.

    A ``step`` changes daily demand by ``level_change`` from that day on. A ``turn`` changes the
    trend's daily slope by ``slope_change``. Discontinuing a product does not count as a shift.
    """
    is_step = F.abs("level_change") > CHANGEPOINT_THRESHOLD * F.abs("mean")
    daily_shifts = F.posexplode(F.arrays_zip(*SHIFT_OUTPUTS)).alias("offset", "shift")
    return (
        _fit_full_history(demand, skus, settings, SHIFT_OUTPUTS)
        .select(*SKU_WAREHOUSE_KEY, "first_date", "days", "mean", daily_shifts)
        .select("*", "shift.*")
        .filter(is_step | _is_material_slope_change())
        .select(
            *SKU_WAREHOUSE_KEY,
            F.date_add("first_date", "offset").alias("shift_date"),
            F.when(is_step, "step").otherwise("turn").alias("kind"),
            *SHIFT_OUTPUTS,
            F.col("mean").alias("avg_daily_demand"),
        )
    )
