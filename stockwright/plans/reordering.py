"""Queries for formula-based and cost-optimised reorder points."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stockwright.operators import (
    backtests,
    forecasting,
    optimizer,
    replenishment,
    reports,
)
from stockwright.operators.dimensions import with_service_target
from stockwright.operators.fitting import ForecastSettings
from stockwright.operators.reports import FilterValues
from stockwright.plans.network import SupplyNetwork


def forecast_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum forecast units per SKU-warehouse pair over the last 30 days of the forecast horizon."""
    return replenishment.forecast_total(
        SupplyNetwork(spark, data_dir).raw("planner_forecasts")
    )


def projected_shortfalls(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return the SKU-warehouse pairs projected to fall below safety stock, with the date."""
    network = SupplyNetwork(spark, data_dir, as_of)
    return replenishment.projected_shortfalls(
        network.signals, network.forecast, network.as_of
    )


def forecast_reorder_points(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return forecast-based and baseline reorder points and signals per stocked pair."""
    network = SupplyNetwork(spark, data_dir, as_of)
    series_df = forecasting.select_active_series(
        network.demand, network.skus, top_n=None
    )
    outlook_df = forecasting.compute_demand_outlook(
        forecasting.fit_models(series_df, ForecastSettings())
    )
    signals_df = with_service_target(network.signals, network.service_levels)
    return replenishment.compute_forecast_reorder_points(signals_df, outlook_df)


def optimizer_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand, lead time, costs, service level and capacity per stocked pair."""
    network = SupplyNetwork(spark, data_dir)
    return network.with_optimizer_inputs(network.sourced_cover).select(
        optimizer.INPUT_COLUMNS
    )


def reorder_cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's expected holding and stockout costs at 25 candidate reorder points."""
    return optimizer.reorder_cost_curve(optimizer_inputs(spark, data_dir))


def newsvendor_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pair's exact minimum-cost reorder point and savings over the best candidate."""
    return optimizer.compute_newsvendor_reorder_points(
        optimizer_inputs(spark, data_dir)
    )


def shared_capacity_reorder_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minimum-cost reorder points subject to each warehouse's shared capacity."""
    return optimizer.optimize_with_shared_capacity(optimizer_inputs(spark, data_dir))


def reorder_point_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the service level of optimised and textbook reorder points over the last year."""
    reorder_points_df = optimizer.with_optimized_reorder_point(
        optimizer_inputs(spark, data_dir)
    )
    return backtests.backtest_reorder_points(
        reorder_points_df, SupplyNetwork(spark, data_dir).demand
    )


def replenishment_view(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Build the planner worksheet with each pair's reorder signal and optimised reorder point."""
    network = SupplyNetwork(spark, data_dir, as_of)
    inputs_df = network.with_optimizer_inputs(network.signals)
    return optimizer.with_optimized_reorder_point(inputs_df).select(
        reports.WORKSHEET_COLUMNS
    )


def replenishment_kpis(
    spark: SparkSession, data_dir: str, *, as_of: date | None = None
) -> DataFrame:
    """Return total savings, total expected cost and the number of pairs to reorder."""
    return reports.replenishment_kpis(replenishment_view(spark, data_dir, as_of=as_of))


def top_reorder_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date | None = None,
    classes: FilterValues = None
) -> DataFrame:
    """Return the top 50 pairs due for reorder, by savings from the optimised reorder point."""
    return reports.top_reorder_candidates(
        replenishment_view(spark, data_dir, as_of=as_of), classes
    )


def reorder_points_long(
    spark: SparkSession, data_dir: str, *, classes: FilterValues = None
) -> DataFrame:
    """Return each pair's optimised and textbook reorder points in long format."""
    network = SupplyNetwork(spark, data_dir)
    inputs_df = network.with_optimizer_inputs(network.sourced_cover)
    return reports.reorder_points_long(
        optimizer.with_optimized_reorder_point(inputs_df), classes
    )


def reorder_point_distribution(
    spark: SparkSession, data_dir: str, *, classes: FilterValues = None
) -> DataFrame:
    """Compute exact box plot statistics of optimised and textbook reorder points per class."""
    return reports.reorder_point_distribution(
        reorder_points_long(spark, data_dir, classes=classes)
    )


def approx_reorder_point_quartiles(
    spark: SparkSession, data_dir: str, *, classes: FilterValues = None
) -> DataFrame:
    """Compute reorder point box plot statistics using approximate quartiles to avoid a sort."""
    reorder_points_df = reorder_points_long(spark, data_dir, classes=classes)
    return reports.approx_reorder_point_distribution(reorder_points_df)
