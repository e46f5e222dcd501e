"""Point-in-time joins that value facts using the contracts and prices in effect at the time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import total
from stockwright.operators.history import VENDOR_TERMS_SPEC, as_of_join
from stockwright.operators.relational import change_over_months
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY

_PRICE_COLUMNS = ["unit_cost", "selling_price"]


def join_po_contract_as_of(
    purchase_orders: DataFrame, vendor_history: DataFrame
) -> DataFrame:
    """Join each purchase order to the vendor terms in effect at the start of its order date."""
    term_columns = VENDOR_TERMS_SPEC.columns
    return as_of_join(
        purchase_orders, vendor_history, "vendor_id", "po_date", term_columns
    ).select(
        "po_id",
        "vendor_id",
        "po_date",
        F.datediff("actual_arrival_date", "po_date").alias("actual_lead_time_days"),
        "valid_from",
        *term_columns,
    )


def lead_time_shift_by_quarter(orders_with_terms: DataFrame) -> DataFrame:
    """Compute each vendor's mean contract and actual lead times and their quarter-over-quarter change.

    Takes the output of :func:`join_po_contract_as_of`. A shift in only the actual lead time means
    that delivery performance changed and the contract did not.
    """
    shift_columns = {
        "contract_shift_days": "avg_contract_days",
        "actual_shift_days": "avg_actual_days",
    }
    return (
        orders_with_terms.dropna(
            subset=["contract_lead_time_days", "actual_lead_time_days"]
        )
        .groupBy("vendor_id", F.trunc("po_date", "quarter").alias("po_quarter"))
        .agg(
            F.count("*").alias("po_count"),
            F.avg("contract_lead_time_days").alias("avg_contract_days"),
            F.avg("actual_lead_time_days").alias("avg_actual_days"),
        )
        .withColumns(
            {
                shift_column: change_over_months(
                    avg_column, "po_quarter", months=3, within=["vendor_id"]
                )
                for shift_column, avg_column in shift_columns.items()
            }
        )
    )


def inventory_value_as_of(inventory: DataFrame, sku_history: DataFrame) -> DataFrame:
    """Value each distinct inventory snapshot at the cost and price in effect at the start of its day."""
    snapshots = inventory.select("snapshot_date", *SKU_WAREHOUSE_KEY, "on_hand_units")
    cost = F.col("unit_cost")
    price = F.col("selling_price")
    return as_of_join(
        snapshots, sku_history, "sku_id", "snapshot_date", _PRICE_COLUMNS, distinct=True
    ).select(
        *snapshots.columns,
        cost,
        price,
        (F.col("on_hand_units") * cost).alias("on_hand_value_usd"),
        (price - cost).alias("unit_margin"),
    )


def order_margin_as_of(orders: DataFrame, sku_history: DataFrame) -> DataFrame:
    """Aggregate revenue, cost and margin by month and category, using prices as of the order time.

    Orders with null units, cost or price are counted but excluded from all three amounts.
    """
    revenue = F.col("units_fulfilled") * F.col("selling_price")
    cost = F.col("units_fulfilled") * F.col("unit_cost")
    timestamped_orders = orders.filter(F.col("order_at").isNotNull())
    is_priced = revenue.isNotNull() & cost.isNotNull()
    return (
        as_of_join(
            timestamped_orders,
            sku_history,
            "sku_id",
            "order_at",
            ["category", *_PRICE_COLUMNS],
        )
        .groupBy(F.trunc("order_date", "month").alias("order_month"), "category")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(is_priced).alias("priced_orders"),
            total(F.when(is_priced, revenue)).alias("revenue_usd"),
            total(F.when(is_priced, cost)).alias("cost_usd"),
        )
        .withColumn("margin_usd", F.col("revenue_usd") - F.col("cost_usd"))
    )
