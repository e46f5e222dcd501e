"""Jobs that rebuild the six marts individually. Each is overwritten and registered as a view."""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs.runs import open_job
from stockwright.plans.network import SupplyNetwork
from stockwright.session import run_in_parallel
from stockwright.sources.store import Store

# Output table name for each mart.
MART_TABLES = {
    "inventory_health": "mart_inventory_health",
    "otif_summary": "mart_otif",
    "vendor_scorecard": "mart_vendor_scorecard",
    "warehouse_performance": "mart_warehouse_performance",
    "forecast_accuracy": "mart_forecast_accuracy",
    "reorder_recommendations": "mart_reorder_recommendations",
}

# Builders for the marts that do not depend on a forecast.
CORE_MARTS = {
    "inventory_health": SupplyNetwork.inventory_health,
    "otif_summary": SupplyNetwork.otif_summary,
    "vendor_scorecard": SupplyNetwork.vendor_scorecard,
    "warehouse_performance": SupplyNetwork.warehouse_performance,
}


def store_marts(
    network: SupplyNetwork, store: Store, mart_names: Iterable[str]
) -> None:
    """Overwrite the given marts in parallel, using the input directory's forecast where needed."""
    builders = CORE_MARTS | {
        "forecast_accuracy": lambda n: n.forecast_accuracy(n.forecast),
        "reorder_recommendations": lambda n: n.reorder_recommendations(
            n.raw("planner_forecasts")
        ),
    }
    marts = {MART_TABLES[name]: builders[name](network) for name in mart_names}
    run_in_parallel(
        store.spark, [partial(store.publish, *mart) for mart in marts.items()]
    )


def inventory_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = None
) -> DataFrame:
    """Store stock, days of supply, stockout risk, slow-moving flag and value per SKU-warehouse."""
    network, store = open_job(spark, data_dir, out_dir, as_of)
    return store.publish(MART_TABLES["inventory_health"], network.inventory_health())


def otif_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store OTIF and fill rates by warehouse, product category and month."""
    network, store = open_job(spark, data_dir, out_dir)
    return store.publish(MART_TABLES["otif_summary"], network.otif_summary())


def vendor_scorecard(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each vendor's lead times, late rate, spend, defect cost and scorecard score."""
    network, store = open_job(spark, data_dir, out_dir)
    return store.publish(MART_TABLES["vendor_scorecard"], network.vendor_scorecard())


def warehouse_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each warehouse's shipping speed, on-time rate and order backlog."""
    network, store = open_job(spark, data_dir, out_dir)
    return store.publish(
        MART_TABLES["warehouse_performance"], network.warehouse_performance()
    )


def forecast_accuracy(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store MAPE, WAPE, bias and interval coverage of the issued forecasts per SKU-warehouse."""
    network, store = open_job(spark, data_dir, out_dir)
    accuracy = network.forecast_accuracy(network.forecast)
    return store.publish(MART_TABLES["forecast_accuracy"], accuracy)


def reorder_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = None
) -> DataFrame:
    """Store baseline safety stock, reorder point and reorder flag per stocked SKU-warehouse."""
    network, store = open_job(spark, data_dir, out_dir, as_of)
    recommendations = network.reorder_recommendations(network.raw("planner_forecasts"))
    return store.publish(MART_TABLES["reorder_recommendations"], recommendations)
