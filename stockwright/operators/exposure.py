"""Risk exposure from stockouts, expiring inventory and order variability."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import (
    array_sum,
    clamp,
    fill_null,
    positive_ratio,
    total,
)
from stockwright.operators.demand import build_demand_arrays, units_between
from stockwright.operators.relational import get_latest_date, union_by_name
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY

BULLWHIP_WEEKS = 52


def stockout_losses(
    stockouts: DataFrame, demand: DataFrame, skus: DataFrame
) -> DataFrame:
    """Compute the demand during each stockout and its value at the current selling price.

    A stockout lasts from the snapshot that detected it through the day before the snapshot that
    shows stock again. Revenue at risk is null for SKUs without a price.
    """
    end_date = F.coalesce(F.date_sub("closed_on", 1), "last_date")
    stockout_units = fill_null(array_sum(units_between("opened_on", end_date)), 0)
    return (
        stockouts.join(build_demand_arrays(demand), SKU_WAREHOUSE_KEY, "left")
        .select(
            *SKU_WAREHOUSE_KEY,
            "opened_on",
            "closed_on",
            stockout_units.alias("units_demanded"),
        )
        .join(skus.select("sku_id", "selling_price"), "sku_id", "left")
        .withColumn(
            "revenue_at_risk_usd", F.col("units_demanded") * F.col("selling_price")
        )
        .drop("selling_price")
    )


def writedown_exposure(stock_cover: DataFrame) -> DataFrame:
    """Return the pairs with stock that will expire unsold at the trailing 90-day demand rate.

    The extracts do not include stock age, so all stock is assumed to be new and the results are
    lower bounds. ``storage_cost_usd`` is the cost of holding the unsold units until they expire.
    """
    on_hand = F.col("on_hand_units")
    shelf_life = F.col("shelf_life_days")
    unsold = F.col("unsold_units")
    daily_storage_cost = F.col("storage_cost_per_unit_per_day")
    projected_sales = clamp(F.col("units_90d") * shelf_life / 90, 0, on_hand)
    return (
        stock_cover.filter((on_hand > 0) & (shelf_life > 0))
        .withColumn("unsold_units", on_hand - projected_sales)
        .filter(unsold > 0)
        .select(
            *SKU_WAREHOUSE_KEY,
            "category",
            on_hand,
            shelf_life,
            unsold,
            (unsold * F.col("unit_cost")).alias("writedown_usd"),
            (unsold * shelf_life * daily_storage_cost).alias("storage_cost_usd"),
        )
    )


def bullwhip_ratio(
    demand: DataFrame, purchase_orders: DataFrame, weeks: int = BULLWHIP_WEEKS
) -> DataFrame:
    """Compute each SKU's ratio of weekly purchase order variability to weekly demand variability.

    Variability is the coefficient of variation over the ``weeks`` ending on the latest demand
    date; weeks with no rows count as 0. A ratio above 1 means that orders to vendors are more
    volatile than customer demand.
    """
    start = get_latest_date(demand, "demand_date", minus_days=7 * weeks)
    demand_and_orders = union_by_name(
        [
            demand.selectExpr("sku_id", "demand_date AS day", "units_demanded"),
            purchase_orders.selectExpr("sku_id", "po_date AS day", "units_ordered"),
        ]
    )

    def coefficient_of_variation(column: str) -> Column:
        units = F.col(column).cast("double")
        scaled_variance = weeks * F.sum(units * units) - F.sum(units) ** 2
        return positive_ratio(
            F.sqrt(F.greatest(scaled_variance, F.lit(0))), F.sum(units)
        )

    return (
        demand_and_orders.filter(F.col("sku_id").isNotNull() & (F.col("day") > start))
        .withColumn("week", F.ceil(F.datediff("day", start) / 7))
        .filter(F.col("week") <= weeks)
        .groupBy("sku_id", "week")
        .agg(*[F.sum(name).alias(name) for name in ("units_demanded", "units_ordered")])
        .groupBy("sku_id")
        .agg(
            total("units_demanded").alias("units_demanded"),
            total("units_ordered").alias("units_ordered"),
            coefficient_of_variation("units_demanded").alias("demand_swing"),
            coefficient_of_variation("units_ordered").alias("order_swing"),
        )
        .withColumn("bullwhip_ratio", positive_ratio("order_swing", "demand_swing"))
    )
