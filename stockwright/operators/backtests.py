"""Backtests of the forecast models and reorder points against historical demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.accuracy import bias, interval_coverage, wape
from stockwright.functions.arithmetic import array_sum, fraction_where
from stockwright.operators.demand import MIN_TRAINING_DAYS, daily_series
from stockwright.operators.fitting import ForecastSettings
from stockwright.operators.forecasting import fit_models, get_holdout_predictions
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY

# The naive baseline forecast is the mean demand over this many trailing training days.
NAIVE_BASELINE_DAYS = 28


def backtest_forecasts(
    series: DataFrame, settings: ForecastSettings, periods: int = 3
) -> DataFrame:
    """Compute rolling-origin forecast errors per holdout period, ABC class and week ahead.

    A single holdout can be unrepresentative, so each series is truncated and refitted for several
    successive periods. Each fit excludes its holdout period and all later data.
    """
    holdout_days = settings.holdout_days
    days = F.col("days")
    truncated_series = (
        series.withColumn(
            "cut",
            F.explode(F.lit([holdout_days * period for period in range(periods)])),
        )
        .withColumn("days", days - F.col("cut"))
        .filter(days >= holdout_days + MIN_TRAINING_DAYS)
        .withColumn("units", F.slice("units", 1, days))
        .withColumn(
            "naive",
            array_sum(
                F.slice(
                    "units", -holdout_days - NAIVE_BASELINE_DAYS, NAIVE_BASELINE_DAYS
                )
            ),
        )
    )
    fits = fit_models(truncated_series, settings, carried=["naive"])
    week_ahead = F.floor(F.datediff("forecast_date", "holdout_start") / 7) + 1
    return (
        get_holdout_predictions(fits, carried=["holdout_start", "abc_class", "naive"])
        .groupBy("holdout_start", "abc_class", week_ahead.alias("week_ahead"))
        .agg(
            F.count("*").alias("observation_count"),
            wape("actual_units", "yhat").alias("wape"),
            wape("actual_units", F.col("naive") / NAIVE_BASELINE_DAYS).alias(
                "naive_wape"
            ),
            bias("actual_units", "yhat").alias("mean_bias"),
            interval_coverage("actual_units", "yhat_lower", "yhat_upper").alias(
                "band_coverage"
            ),
        )
    )


def backtest_reorder_points(
    reorder_points: DataFrame, demand: DataFrame, days: int = 365
) -> DataFrame:
    """Compute the service level each reorder point would have achieved over the last ``days``.

    Reorder points assume independent, normally distributed daily demand. This backtest splits
    actual demand into ``cycles`` of one lead time each and measures the fraction whose demand the
    reorder point covers. SKU-warehouse pairs with less than one lead time of history, or with a
    lead time of 0, are omitted.
    """
    lead_time = F.col("lead_time_days")
    methods = ("optimized", "textbook")
    group_columns = [
        *SKU_WAREHOUSE_KEY,
        "target_service_level",
        *[f"reorder_point_{method}" for method in methods],
    ]

    def achieved_service_level(method: str) -> Column:
        is_covered = F.col("cycle_units") <= F.col(f"reorder_point_{method}")
        return fraction_where(is_covered).alias(f"service_level_{method}")

    return (
        reorder_points.select(*group_columns, lead_time)
        .join(daily_series(demand), SKU_WAREHOUSE_KEY)
        .select(
            *group_columns,
            lead_time,
            F.posexplode_outer(F.slice(F.reverse("units"), 1, days)),
        )
        .groupBy(*group_columns, lead_time, F.floor(F.try_divide("pos", lead_time)))
        .agg(
            F.sum("col").alias("cycle_units"),
            F.count("reorder_point_optimized").alias("days"),
        )
        .filter((F.col("days") == lead_time) & (lead_time > 0))
        .groupBy(group_columns)
        .agg(F.count("*").alias("cycles"), *map(achieved_service_level, methods))
    )
