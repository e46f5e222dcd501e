"""Queries for demand history, forecast models and issued forecasts."""

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import (
    accuracy,
    backtests,
    demand,
    diagnostics,
    forecasting,
    reports,
)
from stockwright.operators.fitting import ForecastSettings
from stockwright.operators.forecasting import DEFAULT_TOP_N
from stockwright.operators.relational import filter_by_allowed_values
from stockwright.plans.network import SupplyNetwork


def demand_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 30/90/365-day demand totals, means and variability per SKU and warehouse."""
    return demand.compute_trailing_demand(SupplyNetwork(spark, data_dir).demand)


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand for the latest 120 dates of each SKU-warehouse pair."""
    return demand.recent_history(SupplyNetwork(spark, data_dir).demand)


def top_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 SKU-warehouse pairs by recent demand, which the daily run forecasts."""
    return demand.select_top_series(
        SupplyNetwork(spark, data_dir).demand, DEFAULT_TOP_N
    )


def dense_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled daily demand per SKU-warehouse pair, with a training/holdout split."""
    return demand.build_dense_daily_series(SupplyNetwork(spark, data_dir).demand)


def dense_weekly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gap-filled weekly demand per SKU-warehouse pair, for planning slow-moving items."""
    return demand.build_dense_weekly_series(SupplyNetwork(spark, data_dir).demand)


def approx_active_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct SKUs sold each month, per warehouse and network-wide."""
    return diagnostics.estimate_active_skus(SupplyNetwork(spark, data_dir).demand)


def forecast_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-sample predictions for the last 30 days of each active series."""
    network = SupplyNetwork(spark, data_dir)
    series_df = forecasting.select_active_series(
        network.demand, network.skus, top_n=None
    )
    return forecasting.get_holdout_predictions(
        forecasting.fit_models(series_df, ForecastSettings())
    )


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, periods: int = 3
) -> DataFrame:
    """Backtest the models against a naive baseline over past months, by class and horizon week."""
    network = SupplyNetwork(spark, data_dir)
    series_df = forecasting.select_active_series(
        network.demand, network.skus, top_n=None
    )
    return backtests.backtest_forecasts(series_df, ForecastSettings(), periods)


def demand_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each series into trend (with changepoints), weekly, yearly and holiday effects."""
    network = SupplyNetwork(spark, data_dir)
    return forecasting.decompose_demand(
        network.demand, network.skus, ForecastSettings()
    )


def demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the date and magnitude of level shifts and trend changes in each demand series."""
    network = SupplyNetwork(spark, data_dir)
    return forecasting.detect_demand_shifts(
        network.demand, network.skus, ForecastSettings(holdout_days=0)
    )


def forecast_series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the series in the issued forecast; empty if there is no forecast file."""
    return accuracy.list_forecast_series(SupplyNetwork(spark, data_dir).forecast)


def actual_vs_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    sku_id: str | None = None,
    warehouse_id: str | None = None,
) -> DataFrame:
    """Union the last 120 days of actual demand with the forecasts and their prediction intervals.

    Results can be filtered by ``sku_id`` and ``warehouse_id``.
    """
    network = SupplyNetwork(spark, data_dir)
    filters = {"sku_id": sku_id, "warehouse_id": warehouse_id}
    allowed_values = {
        name: [value] for name, value in filters.items() if value is not None
    }
    return accuracy.combine_actuals_and_forecasts(
        filter_by_allowed_values(network.forecast, **allowed_values), network.demand
    )


def forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute errors for each issued forecast day with known actual demand."""
    network = SupplyNetwork(spark, data_dir)
    return accuracy.forecast_errors(network.forecast, network.demand)


def forecast_bias_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly forecast bias and its month-over-month change."""
    return accuracy.compute_bias_trend(forecast_errors(spark, data_dir))


def degrading_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts evaluated within the last week whose error exceeds 30%."""
    network = SupplyNetwork(spark, data_dir)
    errors_df = accuracy.forecast_errors(network.forecast, network.demand)
    return accuracy.degrading_forecasts(errors_df, network.demand)


def compare_forecast_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest forecast run with the previous run for each series."""
    network = SupplyNetwork(spark, data_dir)
    return accuracy.compare_latest_runs(network.forecast, network.demand)


def accuracy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean forecast error per product category."""
    network = SupplyNetwork(spark, data_dir)
    return reports.accuracy_by_category(network.forecast_accuracy(network.forecast))


def worst_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten SKU-warehouse pairs with the highest weighted forecast error."""
    network = SupplyNetwork(spark, data_dir)
    return reports.worst_forecasts(network.forecast_accuracy(network.forecast))
