"""Formula-based replenishment: safety stock, reorder signals and projected shortfalls."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import null_as_false, fill_null, total
from stockwright.functions.policy import (
    reorder_point,
    safety_stock,
    safety_stock_variable_lead,
    service_level_z,
)
from stockwright.operators.demand import with_trailing_demand
from stockwright.operators.dimensions import FALLBACK_SERVICE_LEVEL, with_service_target
from stockwright.operators.relational import get_latest_date
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY
from stockwright.sources.staging import stage_forecast

# The lead time assumed without a contract, and the baseline z-score (about a 95% service level).
FALLBACK_LEAD_TIME_DAYS = 14
BASELINE_Z = 1.65

RECOMMENDATION_COLUMNS = [
    *SKU_WAREHOUSE_KEY,
    "sku_name",
    "category",
    "abc_class",
    "unit_cost",
    "primary_vendor_id",
    "contract_lead_time_days",
    "lead_time_variance_days",
    "target_service_level",
    "inventory_position",
    "avg_daily_demand_30d",
    "units_std_90d",
    "forecast_units_30d",
    "safety_stock_baseline",
    "reorder_point_baseline",
    "needs_reorder",
]

_DEMAND = "avg_daily_demand_30d"
_DEMAND_STD = "units_std_90d"


def planning_lead_time() -> Column:
    """Return the primary vendor's contract lead time, or the fallback if it is null."""
    return fill_null("contract_lead_time_days", FALLBACK_LEAD_TIME_DAYS)


def forecast_total(raw_forecast: DataFrame) -> DataFrame:
    """Sum forecast units per SKU-warehouse pair over the last 30 days of the forecast horizon.

    Placeholder rows produce no total, but their dates count towards the horizon.
    """
    return (
        stage_forecast(raw_forecast)
        .filter(
            F.col("forecast_date")
            > get_latest_date(raw_forecast, "forecast_date", minus_days=30)
        )
        .groupBy(SKU_WAREHOUSE_KEY)
        .agg(total("forecast_units").alias("forecast_units_30d"))
    )


def with_reorder_signal(pairs: DataFrame) -> DataFrame:
    """Add the baseline safety stock and reorder point, and flag inventory positions below that point.

    ``pairs`` must include the inventory position, trailing demand and contract lead time.
    """
    lead_time = planning_lead_time()
    safety_units = safety_stock(BASELINE_Z, _DEMAND_STD, lead_time)
    baseline_point = reorder_point(_DEMAND, lead_time, safety_units)
    return pairs.withColumns(
        {
            "safety_stock_baseline": safety_units,
            "reorder_point_baseline": baseline_point,
            "needs_reorder": null_as_false(
                F.col("inventory_position") < baseline_point
            ),
        }
    )


def reorder_recommendations(
    inventory_position: DataFrame,
    demand_history: DataFrame,
    raw_forecast: DataFrame,
    products: DataFrame,
    service_levels: DataFrame,
) -> DataFrame:
    """Build the reorder mart, with one row per stocked SKU-warehouse pair.

    ``products`` holds SKUs with their vendor terms. The forecast is included for the planner's
    reference; the reorder signal uses only historical demand.
    """
    pairs = (
        with_trailing_demand(inventory_position, demand_history)
        .join(forecast_total(raw_forecast), SKU_WAREHOUSE_KEY, "left")
        .fillna(0, "forecast_units_30d")
        .join(products, "sku_id", "left")
    )
    signals = with_reorder_signal(with_service_target(pairs, service_levels))
    return signals.select(RECOMMENDATION_COLUMNS)


def _with_service_level_z(pairs: DataFrame, service_level: float | None) -> DataFrame:
    if service_level is not None:
        z = service_level_z(service_level)
        return pairs.withColumns({"service_level": F.lit(service_level), "z_score": z})
    target_level = fill_null("target_service_level", FALLBACK_SERVICE_LEVEL)
    pairs_with_level = pairs.withColumn("service_level", target_level)
    return pairs_with_level.withColumn("z_score", service_level_z("service_level"))


def _build_safety_stock_policy(
    pairs: DataFrame,
    safety_units: Column,
    rejection_reason: Column,
    *extra_columns: str
) -> DataFrame:
    return pairs.withColumn(
        "safety_stock", F.when(rejection_reason.isNull(), safety_units)
    ).select(
        *SKU_WAREHOUSE_KEY,
        "service_level",
        "z_score",
        *extra_columns,
        "safety_stock",
        reorder_point(_DEMAND, planning_lead_time(), "safety_stock").alias(
            "reorder_point"
        ),
        rejection_reason.alias("rejected_because"),
    )


def compute_textbook_policy(
    pairs: DataFrame, service_level: float | None = None
) -> DataFrame:
    """Compute safety stock and reorder point at each pair's target, or at ``service_level`` if given.

    Pairs with invalid inputs get null results and a reason in ``rejected_because``.
    """
    lead_time = planning_lead_time()
    rejection_reason = (
        F.when(F.col(_DEMAND) < 0, "negative_demand")
        .when(F.col(_DEMAND_STD) < 0, "negative_deviation")
        .when(lead_time < 0, "negative_lead_time")
    )
    safety_units = safety_stock("z_score", _DEMAND_STD, lead_time)
    return _build_safety_stock_policy(
        _with_service_level_z(pairs, service_level), safety_units, rejection_reason
    )


def compute_variable_lead_time_policy(
    pairs: DataFrame, service_level: float | None = None
) -> DataFrame:
    """Like :func:`compute_textbook_policy`, but also account for vendor lead-time variability.

    Despite its name, ``lead_time_variance_days`` in the vendor master is a standard deviation.
    """
    lead_std_column = "std_lead_time_days"
    pairs = pairs.withColumn(lead_std_column, fill_null("lead_time_variance_days", 0.0))
    formula_args = (_DEMAND, _DEMAND_STD, planning_lead_time(), lead_std_column)
    rejection_reason = F.when(F.col(lead_std_column) < 0, "negative_deviation").when(
        safety_stock_variable_lead(1.0, *formula_args).isNull(), "negative_variance"
    )
    safety_units = safety_stock_variable_lead("z_score", *formula_args)
    return _build_safety_stock_policy(
        _with_service_level_z(pairs, service_level),
        safety_units,
        rejection_reason,
        lead_std_column,
    )


def compute_forecast_reorder_points(
    signals: DataFrame, forecast_summary: DataFrame
) -> DataFrame:
    """Compute a forecast-based reorder point and signal alongside the historical baseline.

    The signal anticipates seasonal changes, and its safety stock covers only forecast error.
    Pairs without a model fall back to their trailing mean and standard deviation.
    """
    lead_time = planning_lead_time()
    safety_units = safety_stock(
        "z_score", F.coalesce("forecast_error", _DEMAND_STD), lead_time
    )
    forecast_point = reorder_point(
        F.coalesce("avg_daily_forecast", _DEMAND), lead_time, safety_units
    )
    return _with_service_level_z(
        signals.join(forecast_summary, SKU_WAREHOUSE_KEY, "left"), None
    ).select(
        *SKU_WAREHOUSE_KEY,
        "inventory_position",
        lead_time.alias("lead_time_days"),
        "service_level",
        "avg_daily_forecast",
        "forecast_error",
        "reorder_point_baseline",
        forecast_point.alias("reorder_point_forecast"),
        "needs_reorder",
        null_as_false(F.col("inventory_position") < forecast_point).alias(
            "needs_reorder_by_forecast"
        ),
    )


def projected_shortfalls(
    signals: DataFrame, forecast: DataFrame, as_of: date
) -> DataFrame:
    """Return the pairs forecast to fall below safety stock, with the first date that happens."""
    cumulative_window = Window.partitionBy(SKU_WAREHOUSE_KEY).orderBy("forecast_date")
    cumulative_demand = (
        forecast.filter(F.col("forecast_date") > as_of)
        .groupBy(*SKU_WAREHOUSE_KEY, "forecast_date")
        .agg(total("forecast_units").alias("units"))
        .withColumn("units", F.sum("units").over(cumulative_window))
    )
    stock_columns = [*SKU_WAREHOUSE_KEY, "inventory_position", "safety_stock_baseline"]
    return (
        cumulative_demand.join(signals.select(stock_columns), SKU_WAREHOUSE_KEY)
        .withColumn("projected", F.col("inventory_position") - F.col("units"))
        .filter(F.col("projected") < F.col("safety_stock_baseline"))
        .groupBy(stock_columns)
        .agg(
            F.min("forecast_date").alias("shortfall_date"),
            F.min_by("projected", "forecast_date").alias("projected_position"),
        )
    )
