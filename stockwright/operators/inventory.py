"""Inventory position, health, turnover, stockouts and warehouse capacity utilization.

Inventory snapshots are point-in-time balances: they are not additive over time, and duplicate
snapshots are counted once.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import null_as_false, fill_null, positive_ratio
from stockwright.functions.cover import (
    EXCESS_DAYS,
    days_of_supply,
    is_slow_moving,
    stockout_risk,
)
from stockwright.operators.demand import (
    build_demand_arrays,
    compute_recent_demand,
    units_between,
    with_trailing_demand,
)
from stockwright.operators.dimensions import with_service_target
from stockwright.operators.relational import get_latest_date
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY

STOCK_COLUMNS = [
    "on_hand_units",
    "reserved_units",
    "in_transit_units",
    "available_units",
]

HEALTH_COLUMNS = [
    *SKU_WAREHOUSE_KEY,
    "sku_name",
    "category",
    "abc_class",
    "warehouse_name",
    "region",
    "latest_snapshot_date",
    *STOCK_COLUMNS,
    "inventory_position",
    "avg_daily_demand_30d",
    "avg_daily_demand_90d",
    "days_of_supply_30d",
    "stockout_risk_score",
    "is_slow_moving",
    "on_hand_value_usd",
    "target_service_level",
]

# Stock with fewer annual inventory turns than this may be flagged as excess.
MIN_INVENTORY_TURNS = 2


def get_latest_stock(inventory: DataFrame) -> DataFrame:
    """Return the latest snapshot for each SKU-warehouse pair, regardless of its age.

    Uses an aggregation instead of a ranking window, which avoids a sort and shuffles only one row
    per pair from each input split.
    """
    return inventory.groupBy(SKU_WAREHOUSE_KEY).agg(
        F.max("snapshot_date").alias("snapshot_date"),
        *[F.max_by(name, "snapshot_date").alias(name) for name in STOCK_COLUMNS],
    )


def latest_snapshot_rows(inventory: DataFrame) -> DataFrame:
    """Return the raw rows at each pair's latest snapshot date, including duplicates."""
    latest_dates = inventory.groupBy(SKU_WAREHOUSE_KEY).agg(
        F.max("snapshot_date").alias("snapshot_date")
    )
    return inventory.join(
        latest_dates, ["snapshot_date", *SKU_WAREHOUSE_KEY], "left_semi"
    )


def open_po_units(
    purchase_orders: DataFrame, as_of: date, *, undated_is_open: bool = False
) -> DataFrame:
    """Sum the units per pair on purchase orders that arrive on or after ``as_of``.

    Orders with no arrival date are included only if ``undated_is_open`` is set.
    """
    arrival_date = F.col("actual_arrival_date")
    is_open = (arrival_date >= as_of) | (arrival_date.isNull() & F.lit(undated_is_open))
    return (
        purchase_orders.filter(is_open)
        .groupBy(SKU_WAREHOUSE_KEY)
        .agg(fill_null(F.sum("units_ordered"), 0).alias("open_po_units"))
    )


def with_inventory_position(
    stock: DataFrame, purchase_orders: DataFrame, as_of: date
) -> DataFrame:
    """Add ``open_po_units`` and ``inventory_position`` (available + in transit + on order)."""
    position = (
        F.col("available_units") + F.col("in_transit_units") + F.col("open_po_units")
    )
    return (
        stock.withColumnRenamed("snapshot_date", "latest_snapshot_date")
        .join(open_po_units(purchase_orders, as_of), SKU_WAREHOUSE_KEY, "left")
        .fillna(0, "open_po_units")
        .withColumn("inventory_position", position)
    )


def _supply_and_risk_columns() -> dict[str, Column]:
    return {
        "days_of_supply_30d": days_of_supply("on_hand_units", "units_30d", days=30),
        "stockout_risk_score": stockout_risk("on_hand_units", "units_30d", days=30),
    }


def with_stock_cover(
    stock: DataFrame, demand_history: DataFrame, skus: DataFrame
) -> DataFrame:
    """Add demand, SKU attributes, days of supply, stockout risk and value to each stocked pair.

    Stock and demand are joined first, while both are still partitioned by SKU and warehouse.
    """
    is_slow = is_slow_moving("on_hand_units", "units_90d", "shelf_life_days", days=90)
    on_hand_value = F.col("on_hand_units") * F.col("unit_cost")
    return (
        with_trailing_demand(stock, demand_history)
        .join(skus, "sku_id", "left")
        .withColumns(
            _supply_and_risk_columns()
            | {"is_slow_moving": is_slow, "on_hand_value_usd": on_hand_value}
        )
    )


def inventory_health(
    position: DataFrame,
    demand_history: DataFrame,
    skus: DataFrame,
    warehouses: DataFrame,
    service_levels: DataFrame,
) -> DataFrame:
    """Build the inventory mart with one row per stocked SKU-warehouse pair."""
    stock_cover = with_service_target(
        with_stock_cover(position, demand_history, skus), service_levels
    )
    return stock_cover.join(warehouses, "warehouse_id", "left").select(HEALTH_COLUMNS)


def compute_health_by_snapshot(inventory: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute days of supply and stockout risk at each snapshot from trailing 30-day demand.

    Each pair's snapshots and daily demand are joined as two arrays in one row, which avoids a range
    join between snapshots and demand records. Both arrays are bounded by the number of calendar days.
    """
    # Unroll the sum: Spark generates code for plain addition but interprets higher-order functions.
    trailing_units = F.expr(
        " + ".join(f"coalesce(get(recent, {day}), 0)" for day in range(30))
    )
    return (
        inventory.groupBy(SKU_WAREHOUSE_KEY)
        .agg(F.collect_set(F.struct("snapshot_date", "on_hand_units")).alias("counts"))
        .join(build_demand_arrays(demand), SKU_WAREHOUSE_KEY, "left")
        .select(*SKU_WAREHOUSE_KEY, "first_date", "units", F.inline_outer("counts"))
        .withColumn(
            "recent", units_between(F.date_sub("snapshot_date", 29), "snapshot_date")
        )
        .select(
            "snapshot_date",
            *SKU_WAREHOUSE_KEY,
            "on_hand_units",
            trailing_units.alias("units_30d"),
        )
        .withColumns(_supply_and_risk_columns())
    )


def inventory_turnover(inventory: DataFrame, demand: DataFrame) -> DataFrame:
    """Compute inventory turns for each stocked pair over the last 365 days of demand.

    A pair is flagged as excess if it has both low turnover and high current days of supply.
    """
    in_trailing_year = F.col("snapshot_date") > get_latest_date(
        demand, "demand_date", minus_days=365
    )
    avg_stock = (
        inventory.filter(in_trailing_year)
        .select(*SKU_WAREHOUSE_KEY, "snapshot_date", "on_hand_units")
        .distinct()
        .groupBy(SKU_WAREHOUSE_KEY)
        .agg(F.avg("on_hand_units").alias("avg_on_hand_units"))
    )
    is_excess = (F.col("turns") < MIN_INVENTORY_TURNS) & (
        F.col("days_of_supply_30d") > EXCESS_DAYS
    )
    return (
        with_trailing_demand(
            get_latest_stock(inventory), compute_recent_demand(demand, (30, 365))
        )
        .join(avg_stock, SKU_WAREHOUSE_KEY, "left")
        .select(
            *SKU_WAREHOUSE_KEY,
            "units_365d",
            "avg_on_hand_units",
            positive_ratio("units_365d", "avg_on_hand_units").alias("turns"),
            days_of_supply("on_hand_units", "units_30d", days=30).alias(
                "days_of_supply_30d"
            ),
        )
        .withColumn("is_excess", null_as_false(is_excess))
    )


def compute_stock_states(inventory: DataFrame) -> DataFrame:
    """Flag whether each pair was ``in_stock`` at each snapshot, skipping null balances."""
    in_stock = (F.col("on_hand_units") > 0).alias("in_stock")
    return (
        inventory.select(*SKU_WAREHOUSE_KEY, "snapshot_date", in_stock)
        .dropna(subset="in_stock")
        .distinct()
    )


def find_stockouts(states: DataFrame) -> DataFrame:
    """Return one row per run of consecutive out-of-stock snapshots in :func:`compute_stock_states`.

    ``closed_on`` is the date of the next in-stock snapshot, or null if the stockout is ongoing.
    ``count_dates`` lists the snapshot dates in the run.
    """
    latest_first_window = Window.partitionBy(SKU_WAREHOUSE_KEY).orderBy(
        F.desc("snapshot_date")
    )
    next_in_stock_date = F.min(F.when(F.col("in_stock"), F.col("snapshot_date"))).over(
        latest_first_window
    )
    return (
        states.withColumn("closed_on", next_in_stock_date)
        .filter(~F.col("in_stock"))
        .groupBy(*SKU_WAREHOUSE_KEY, "closed_on")
        .agg(F.sort_array(F.collect_list("snapshot_date")).alias("count_dates"))
        .select(
            *SKU_WAREHOUSE_KEY,
            F.array_min("count_dates").alias("opened_on"),
            "closed_on",
            F.size("count_dates").cast("bigint").alias("snapshot_count"),
            "count_dates",
        )
    )


def update_stockouts(
    existing_stockouts: DataFrame, recent_states: DataFrame
) -> DataFrame:
    """Incrementally update the output of :func:`find_stockouts` with new snapshots.

    The ``since`` column of ``existing_stockouts`` holds the date of each pair's earliest new
    snapshot, and ``recent_states`` holds all stock states from that date on. Stockouts that closed
    before that date are final. The rest are recomputed from their own earlier snapshot dates plus
    ``recent_states``, so older states are never read.
    """
    since = F.col("since")
    is_final = null_as_false(F.col("closed_on") < since)
    prior_states = (
        existing_stockouts.filter(~is_final)
        .select(*SKU_WAREHOUSE_KEY, F.explode("count_dates").alias("snapshot_date"))
        .filter(F.col("snapshot_date") < since)
        .withColumn("in_stock", F.lit(False))
    )
    recomputed_stockouts = find_stockouts(
        prior_states.unionByName(recent_states.distinct())
    )
    return (
        existing_stockouts.filter(is_final)
        .drop("since")
        .unionByName(recomputed_stockouts)
    )


def capacity_utilization(stock: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute capacity utilization for each warehouse in ``warehouses`` and for its region.

    Warehouses without a positive capacity get null utilization and are excluded from regional totals.
    """
    warehouse_stock = stock.groupBy("warehouse_id").agg(
        F.sum("on_hand_units").alias("on_hand_units")
    )
    has_capacity_and_region = (F.col("capacity_units") > 0) & F.col(
        "region"
    ).isNotNull()

    def sum_by_region(column: str) -> Column:
        return F.sum(F.when(has_capacity_and_region, F.col(column))).over(
            Window.partitionBy("region")
        )

    return (
        warehouses.select("warehouse_id", "region", "capacity_units")
        .join(warehouse_stock, "warehouse_id", "left")
        .fillna(0, "on_hand_units")
        .withColumns(
            {
                "utilization": positive_ratio("on_hand_units", "capacity_units"),
                "region_utilization": sum_by_region("on_hand_units")
                / sum_by_region("capacity_units"),
            }
        )
    )


def capacity_breaches(inventory: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Return the snapshot dates on which a warehouse exceeded its capacity, with the excess units."""
    return (
        inventory.select(*SKU_WAREHOUSE_KEY, "snapshot_date", "on_hand_units")
        .distinct()
        .groupBy("warehouse_id", "snapshot_date")
        .agg(F.sum("on_hand_units").alias("on_hand_units"))
        .join(warehouses.select("warehouse_id", "capacity_units"), "warehouse_id")
        .withColumn("excess_units", F.col("on_hand_units") - F.col("capacity_units"))
        .filter(F.col("excess_units") > 0)
    )
