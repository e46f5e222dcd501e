"""Accuracy metrics comparing issued forecasts with actual demand."""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.accuracy import bias, interval_coverage, mape, wape
from stockwright.functions.arithmetic import null_as_false, positive_ratio
from stockwright.operators.demand import aggregate_daily_demand, recent_history
from stockwright.operators.relational import (
    change_over_months,
    with_label_columns,
    get_latest_date,
    prefilter_by_keys,
    union_by_name,
    select_top_n,
)
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY
from stockwright.sources.scratch import materialize

# A forecast is degrading if its MAPE exceeds the limit and it was observed within the window.
MAPE_LIMIT = 0.30
MONITORING_WINDOW_DAYS = 7

_ACTUAL = "actual_units"
_FORECAST = "forecast_units"


def forecast_errors(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Return errors per *observation*: a forecast day, from any run, with known actual demand.

    Demand before the first forecast date is not scanned, and the rest is aggregated by day
    before the join.
    """
    first_forecast_date = forecast.agg(F.min("forecast_date")).scalar()
    demand_filter = (F.col("demand_date") >= first_forecast_date) & F.col(
        "units_demanded"
    ).isNotNull()
    actuals = aggregate_daily_demand(
        prefilter_by_keys(
            demand.filter(demand_filter), forecast.select(SKU_WAREHOUSE_KEY).distinct()
        )
    )
    actuals = actuals.toDF(*SKU_WAREHOUSE_KEY, "forecast_date", _ACTUAL)
    error = F.col(_FORECAST) - F.col(_ACTUAL)
    return forecast.join(actuals, [*SKU_WAREHOUSE_KEY, "forecast_date"]).select(
        *SKU_WAREHOUSE_KEY,
        "forecast_date",
        "model_run_id",
        _FORECAST,
        "forecast_units_lower",
        "forecast_units_upper",
        _ACTUAL,
        error.alias("bias"),
        F.abs(error).alias("abs_error"),
        positive_ratio(F.abs(error), _ACTUAL).alias("ape"),
    )


def _error_metrics() -> list[Column]:
    return [
        F.count("*").alias("observation_count"),
        mape(_ACTUAL, _FORECAST).alias("mape"),
        wape(_ACTUAL, _FORECAST, net_returns=True).alias("wape"),
        bias(_ACTUAL, _FORECAST).alias("mean_bias"),
    ]


def forecast_accuracy(errors: DataFrame, skus: DataFrame) -> DataFrame:
    """Build the accuracy mart: error metrics per observed SKU-warehouse pair, across all runs.

    Despite its name, ``coverage_95`` measures whichever prediction interval the forecast has.
    ``latest_model_run_id`` is the lexicographically greatest id, which may not be the newest run.
    """
    interval_columns = ("forecast_units_lower", "forecast_units_upper")
    metrics = errors.groupBy(SKU_WAREHOUSE_KEY).agg(
        *_error_metrics(),
        interval_coverage(_ACTUAL, *interval_columns).alias("coverage_95"),
        F.max("model_run_id").alias("latest_model_run_id"),
    )
    return metrics.join(skus, "sku_id", "left").select(
        *SKU_WAREHOUSE_KEY,
        "sku_name",
        "category",
        "abc_class",
        *metrics.columns[len(SKU_WAREHOUSE_KEY) :],
    )


def degrading_forecasts(
    errors: DataFrame,
    demand: DataFrame,
    days: int = MONITORING_WINDOW_DAYS,
    mape_limit: float = MAPE_LIMIT,
) -> DataFrame:
    """Return each pair's runs observed in the last ``days`` days with MAPE above ``mape_limit``."""
    is_recent = F.col("last_observed_date") > get_latest_date(
        demand, "demand_date", minus_days=days
    )
    return (
        errors.groupBy("model_run_id", *SKU_WAREHOUSE_KEY)
        .agg(F.max("forecast_date").alias("last_observed_date"), *_error_metrics())
        .filter(is_recent & (F.col("mape") > mape_limit))
        .drop("wape", "mean_bias")
    )


def compute_accuracy_by_run(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute accuracy metrics per run and SKU-warehouse pair, including those with no actuals yet.

    ``cutoff_date`` is the day before the first forecast date.
    """
    run_key = [*SKU_WAREHOUSE_KEY, "model_run_id"]
    interval_columns = ("forecast_units_lower", "forecast_units_upper")
    observation_count, *error_metrics = _error_metrics()
    coverage = interval_coverage(_ACTUAL, *interval_columns).alias("coverage_95")
    errors_by_run = forecast_errors(forecast, demand).groupBy(run_key)
    metrics = errors_by_run.agg(
        observation_count, F.sum(_ACTUAL).alias(_ACTUAL), *error_metrics, coverage
    )
    cutoffs = forecast.groupBy(run_key).agg(
        F.date_sub(F.min("forecast_date"), 1).alias("cutoff_date")
    )
    run_metrics = cutoffs.join(metrics, run_key, "left").fillna(
        0, ["observation_count", _ACTUAL]
    )
    return run_metrics.select("cutoff_date", *metrics.columns)


def _value_for_run(run_id: str | None, column_name: str) -> Column:
    """Return an aggregate expression that picks the column's value from the given run's row."""
    return F.max(F.when(F.col("model_run_id") == run_id, F.col(column_name)))


def _metric_comparison_columns(
    baseline: str | None, candidate: str | None
) -> Iterator[Column]:
    for label, column_name in {
        "mape": "mape",
        "wape": "wape",
        "bias": "mean_bias",
    }.items():
        baseline_value = _value_for_run(baseline, column_name)
        candidate_value = _value_for_run(candidate, column_name)
        yield baseline_value.alias(f"baseline_{label}")
        yield candidate_value.alias(f"candidate_{label}")
        yield (candidate_value - baseline_value).alias(f"{label}_change")


def compare_runs(
    metrics: DataFrame,
    baseline: str | None,
    candidate: str | None,
    shared: Sequence[str] = (),
) -> DataFrame:
    """Compare the error metrics of two runs for the SKU-warehouse pairs present in both.

    ``metrics`` has one row per ``model_run_id`` and pair, like the forecast run log. Each change
    is the candidate value minus the baseline value. ``shared`` lists extra columns to keep, whose
    values are the same in both runs.
    """
    return (
        metrics.filter(F.col("model_run_id").isin(baseline, candidate))
        .groupBy(*SKU_WAREHOUSE_KEY, *shared)
        .agg(
            _value_for_run(baseline, "model_run_id").alias("baseline_run_id"),
            _value_for_run(candidate, "model_run_id").alias("candidate_run_id"),
            *_metric_comparison_columns(baseline, candidate),
        )
        .dropna(subset=["baseline_run_id", "candidate_run_id"])
    )


def compare_run_records(records: DataFrame, baseline: str, candidate: str) -> DataFrame:
    """Compare the metrics and ``status`` in two runs' log records, for every pair in either run.

    ``is_degrading`` is true when the candidate's MAPE exceeds ``MAPE_LIMIT``.
    """
    return records.groupBy(SKU_WAREHOUSE_KEY).agg(
        F.lit(baseline).alias("baseline_run_id"),
        F.lit(candidate).alias("candidate_run_id"),
        _value_for_run(baseline, "status").alias("baseline_status"),
        _value_for_run(candidate, "status").alias("candidate_status"),
        *_metric_comparison_columns(baseline, candidate),
        null_as_false(_value_for_run(candidate, "mape") > MAPE_LIMIT).alias(
            "is_degrading"
        ),
    )


def compare_latest_runs(forecast: DataFrame, demand: DataFrame) -> DataFrame:
    """Apply :func:`compare_runs` to the run with the latest forecast date and the one before it."""
    run_end_dates = forecast.groupBy("model_run_id").agg(
        F.max("forecast_date").alias("reach")
    )
    latest_runs = select_top_n(
        run_end_dates, 2, F.desc("reach"), F.desc("model_run_id")
    )
    run_id_by_rank = dict(latest_runs.select("list_position", "model_run_id").collect())
    errors = forecast_errors(
        forecast.filter(F.col("model_run_id").isin(*run_id_by_rank.values())), demand
    )
    metrics = errors.groupBy("model_run_id", *SKU_WAREHOUSE_KEY).agg(*_error_metrics())
    return compare_runs(
        metrics, baseline=run_id_by_rank.get(2), candidate=run_id_by_rank.get(1)
    )


def compute_bias_trend(errors: DataFrame) -> DataFrame:
    """Compute the monthly mean signed error and its change, to show drift in either direction."""
    return (
        errors.dropna(subset="bias")
        .groupBy(F.trunc("forecast_date", "month").alias("forecast_month"))
        .agg(F.count("*").alias("observation_count"), F.avg("bias").alias("mean_bias"))
        .withColumn("bias_change", change_over_months("mean_bias", "forecast_month"))
    )


def list_forecast_series(forecast: DataFrame) -> DataFrame:
    """List the SKU-warehouse pairs in a forecast, each with a display label and row count."""
    return (
        forecast.groupBy(SKU_WAREHOUSE_KEY)
        .agg(F.count("*").alias("n"))
        .select(
            *SKU_WAREHOUSE_KEY,
            F.concat_ws(" @ ", *SKU_WAREHOUSE_KEY).alias("label"),
            "n",
        )
    )


def combine_actuals_and_forecasts(
    forecast: DataFrame, demand: DataFrame, days: int = 120
) -> DataFrame:
    """Union each SKU-warehouse pair's forecasts with its recent daily demand, for charting."""
    predictions = forecast.selectExpr(
        *SKU_WAREHOUSE_KEY,
        "forecast_date AS ds",
        "model_run_id",
        "forecast_units AS y",
        "forecast_units_lower AS yhat_lower",
        "forecast_units_upper AS yhat_upper",
    )
    series_keys = materialize(forecast.select(SKU_WAREHOUSE_KEY).distinct())
    actuals = recent_history(demand, series_keys, days).selectExpr(
        *SKU_WAREHOUSE_KEY, "demand_date AS ds", "double(units_demanded) AS y"
    )
    combined = union_by_name(
        [
            with_label_columns(predictions, kind="forecast"),
            with_label_columns(actuals, kind="actual"),
        ]
    )
    return combined.select(
        *SKU_WAREHOUSE_KEY, "kind", *predictions.columns[len(SKU_WAREHOUSE_KEY) :]
    )
