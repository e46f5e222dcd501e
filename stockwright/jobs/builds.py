"""Daily build jobs for the core marts and the forecast-dependent marts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stockwright.jobs.intake import QUALITY_REPORT, open_tables, store_report
from stockwright.jobs.marts import CORE_MARTS, MART_TABLES
from stockwright.jobs.runs import open_job, scheduled_time
from stockwright.jobs.snapshots import HISTORIES, snapshot_master
from stockwright.operators.check_suites import (
    MART_CHECKS,
    SOURCE_CHECKS,
    STAGING_CHECKS,
)
from stockwright.operators.checks import run_checks
from stockwright.operators.relational import (
    with_label_columns,
    count_table_rows,
    union_by_name,
)
from stockwright.plans.network import SupplyNetwork
from stockwright.session import run_in_parallel
from stockwright.sources.extracts import read_optional_source
from stockwright.sources.schemas import ERP_TABLES
from stockwright.sources.scratch import create_scratch_folder
from stockwright.sources.staging import stage_forecast
from stockwright.sources.store import Store


def register_staging_views(network: SupplyNetwork) -> dict[str, DataFrame]:
    """Register the eight staged ERP tables as temporary views."""
    views = {
        "stg_skus": network.skus,
        "stg_vendors": network.vendors,
        "stg_warehouses": network.warehouses,
        "stg_demand_daily": network.demand,
        "stg_orders": network.orders,
        "stg_inventory_snapshot": network.inventory,
        "stg_purchase_orders": network.purchase_orders,
        "stg_shipments": network.shipments,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def store_core_mart(network: SupplyNetwork, store: Store, mart: str) -> DataFrame:
    """Build and overwrite a core mart (one that does not depend on a forecast)."""
    return store.publish(MART_TABLES[mart], CORE_MARTS[mart](network))


def build_core_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
    run_at: datetime | None = None,
) -> DataFrame:
    """Stage and validate the ERP tables, snapshot master data and publish the four core marts.

    Failed checks are stored and logged but do not fail the job. Returns each relation's row count.
    """
    network, store = open_job(spark, data_dir, out_dir, as_of)
    run_at = run_at or scheduled_time(network.as_of)
    raw_tables = open_tables(network, ERP_TABLES)
    views = register_staging_views(network)

    def check_inputs() -> None:
        staged_tables = {
            name: df for name, df in views.items() if name in STAGING_CHECKS
        }
        report = run_checks(raw_tables | staged_tables, SOURCE_CHECKS | STAGING_CHECKS)
        store_report(store, QUALITY_REPORT, report)

    run_in_parallel(
        spark,
        [
            *[partial(store_core_mart, network, store, mart) for mart in CORE_MARTS],
            *[
                partial(snapshot_master, network, store, name, run_at)
                for name in HISTORIES
            ],
            check_inputs,
        ],
    )
    marts = {mart: store.read(MART_TABLES[mart]) for mart in CORE_MARTS}
    store_report(store, "core_mart_quality_report", run_checks(marts, MART_CHECKS))
    layers = {
        "staging": views,
        "marts": {MART_TABLES[mart]: df for mart, df in marts.items()},
        "snapshots": {name: store.register_view(name) for name in HISTORIES},
    }
    return union_by_name(
        with_label_columns(count_table_rows(tables), layer=layer)
        for layer, tables in layers.items()
    )


def _ingest_forecast(
    network: SupplyNetwork, store: Store, forecast_dir: str
) -> DataFrame:
    raw_forecast = read_optional_source(
        network.spark, forecast_dir, "planner_forecasts"
    )
    forecast = stage_forecast(raw_forecast)
    forecast.createOrReplaceTempView("stg_demand_forecast")
    staged_tables = {"stg_demand_forecast": forecast}
    marts = {
        MART_TABLES["forecast_accuracy"]: network.forecast_accuracy(forecast),
        MART_TABLES["reorder_recommendations"]: network.reorder_recommendations(
            raw_forecast
        ),
    }
    report = run_checks(staged_tables, STAGING_CHECKS)
    *published_dfs, _ = run_in_parallel(
        network.spark,
        [
            *[partial(store.publish, name, df) for name, df in marts.items()],
            partial(store_report, store, "forecast_quality_report", report),
        ],
    )
    return count_table_rows(staged_tables | dict(zip(marts, published_dfs)))


def rebuild_forecast_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Validate the forecast file and overwrite only the two marts that depend on it.

    A missing file is treated as an empty forecast. Returns each relation's row count.
    """
    network, store = open_job(spark, data_dir, out_dir, as_of)
    return _ingest_forecast(network, store, data_dir)


def build_forecast_marts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Bootstrap the two forecast marts: first without the forecast file, then with it.

    The reorder signal does not need a forecast, so it is available even if the file is unreadable.
    Returns each relation's row count after each ``phase``.
    """
    network, store = open_job(spark, data_dir, out_dir, as_of, reuse=True)
    forecast_dirs = {
        "no_forecast": create_scratch_folder(spark).path,
        "with_forecast": data_dir,
    }
    return union_by_name(
        with_label_columns(_ingest_forecast(network, store, forecast_dir), phase=phase)
        for phase, forecast_dir in forecast_dirs.items()
    )
