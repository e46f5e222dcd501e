"""Dashboard panels computed from the output tables of the daily run."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import total
from stockwright.jobs.decisions import REORDER_POINTS, VENDOR_SCORES, read_alert_log
from stockwright.jobs.forecasts import FORECAST
from stockwright.jobs.mart_decisions import decide
from stockwright.jobs.marts import MART_TABLES, store_marts
from stockwright.jobs.runs import open_job
from stockwright.operators import accuracy, reports
from stockwright.operators.alerts import latest_alerts, with_health_signs
from stockwright.operators.optimizer import RESULT_COLUMNS
from stockwright.operators.relational import (
    with_label_columns,
    count_table_rows,
    filter_by_allowed_values,
    union_by_name,
)
from stockwright.plans.network import SupplyNetwork
from stockwright.session import run_in_parallel
from stockwright.sources.schemas import SKU_WAREHOUSE_KEY, SCHEMAS
from stockwright.sources.staging import stage_forecast
from stockwright.sources.store import Store

# Report tables by page, each mapped to the column that is summed for its control total.
PAGES = {
    "overview": {
        "executive_kpis": "inventory_value_usd",
        "otif_monthly_trend": "otif_rate",
        "inventory_by_abc": "on_hand_value",
    },
    "inventory": {
        "days_of_supply_histogram": "pair_count",
        "risk_heatmap": "mean_risk",
        "top_slow_movers": "on_hand_value_usd",
    },
    "forecast": {
        "accuracy_by_category": "mape",
        "worst_forecasts": "wape",
        "forecast_series_index": "n",
        "actual_vs_forecast": "y",
    },
    "replenishment": {
        "replenishment_kpis": "total_savings",
        "reorder_point_distribution": "median",
        "top_reorder_candidates": "cost_savings_vs_textbook",
    },
    "vendors": {
        "vendor_leaderboard": "composite_score",
        "vendors_by_country": "avg_late_rate",
    },
    "warehouses": {
        "network_kpis": "backlog_units_30d",
        "warehouse_ranking": "on_time_rate_90d",
        "otif_by_region_month": "otif_rate",
    },
}

_EMPTY_REORDER_POINTS_SCHEMA = ", ".join(
    f"{c} {'string' if c in SKU_WAREHOUSE_KEY else 'double'}" for c in RESULT_COLUMNS
)


def build_panels(network: SupplyNetwork, store: Store) -> dict[str, DataFrame]:
    """Return all panels by name. The six marts must exist; forecast and decisions are optional."""
    marts = {mart: store.read(table) for mart, table in MART_TABLES.items()}
    health = marts["inventory_health"]
    recommendations = marts["reorder_recommendations"]
    forecast = stage_forecast(
        store.read(FORECAST, if_missing=SCHEMAS["planner_forecasts"])
    )
    reorder_points = store.read(REORDER_POINTS, if_missing=_EMPTY_REORDER_POINTS_SCHEMA)
    vendor_scores = (
        store.read(VENDOR_SCORES) if store.table(VENDOR_SCORES).exists() else None
    )

    signals = with_health_signs(recommendations, health)
    replenishment = reports.replenishment_view(recommendations, reorder_points)
    reorder_points_by_method = reports.reorder_points_long(replenishment)
    leaderboard = reports.vendor_leaderboard(marts["vendor_scorecard"], vendor_scores)
    return {
        "executive_kpis": reports.executive_kpis_from_marts(
            signals, marts["otif_summary"]
        ),
        "otif_monthly_trend": reports.otif_monthly_trend(marts["otif_summary"]),
        "inventory_by_abc": reports.inventory_by_abc(health),
        "latest_alerts": latest_alerts(read_alert_log(store)),
        "inventory_filter_choices": reports.filter_options(health),
        "days_of_supply_histogram": reports.days_of_supply_histogram(health),
        "risk_heatmap": reports.risk_heatmap(health),
        "top_slow_movers": reports.top_slow_movers(health),
        "accuracy_by_category": reports.accuracy_by_category(
            marts["forecast_accuracy"]
        ),
        "worst_forecasts": reports.worst_forecasts(marts["forecast_accuracy"]),
        "forecast_series_index": accuracy.list_forecast_series(forecast),
        "actual_vs_forecast": accuracy.combine_actuals_and_forecasts(
            forecast, network.demand
        ),
        "replenishment_kpis": reports.replenishment_kpis(replenishment),
        "reorder_point_distribution": reports.reorder_point_distribution(
            reorder_points_by_method
        ),
        "top_reorder_candidates": reports.top_reorder_candidates(replenishment),
        "vendor_leaderboard": leaderboard,
        "vendors_by_country": reports.vendors_by_country(leaderboard),
        "network_kpis": reports.network_kpis(marts["warehouse_performance"]),
        "warehouse_ranking": reports.warehouse_ranking(marts["warehouse_performance"]),
        "otif_by_region_month": reports.otif_by_region_month(marts["otif_summary"]),
    }


def publish_dashboard(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Publish every dashboard panel as ``panel_<name>`` alongside its source marts.

    Only the demand table is read from ``data_dir``.
    """
    network, store = open_job(spark, data_dir, out_dir)
    tables = {f"panel_{name}": df for name, df in build_panels(network, store).items()}
    published_dfs = run_in_parallel(
        spark, [partial(store.publish, *table) for table in tables.items()]
    )
    return count_table_rows(dict(zip(tables, published_dfs)))


def publish_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
) -> DataFrame:
    """Store the marts and decisions for the planners' forecast, and publish the dashboard.

    Returns the page, row count and control total of each report table, read back from storage.
    """
    network, store = open_job(spark, data_dir, out_dir, as_of, reuse=True)
    store_marts(network, store, MART_TABLES)
    store.publish(FORECAST, network.raw("planner_forecasts"))
    store_dir = store.root.path
    decide(
        spark,
        store_dir,
        store_dir,
        policy_dir=data_dir,
        only=[REORDER_POINTS, VENDOR_SCORES],
    )
    publish_dashboard(spark, data_dir, store_dir)

    def summarize_panel(name: str, column: str) -> DataFrame:
        control_total = total(column).cast("double").alias("control_total")
        return store.read(f"panel_{name}").agg(
            F.count("*").alias("row_count"), control_total
        )

    return union_by_name(
        with_label_columns(summarize_panel(name, column), page=page, table_name=name)
        for page, tables in PAGES.items()
        for name, column in tables.items()
    )


def pair_chart(
    spark: SparkSession, out_dir: str, *, sku_id: str, warehouse_id: str
) -> DataFrame:
    """Return the published actuals and forecasts for one SKU-warehouse pair."""
    panel = Store(spark, out_dir).read("panel_actual_vs_forecast")
    return filter_by_allowed_values(panel, sku_id=[sku_id], warehouse_id=[warehouse_id])
