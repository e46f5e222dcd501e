"""End-to-end pipelines from raw extracts to forecasts, decisions and alerts."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwright.jobs import decisions
from stockwright.jobs.builds import store_core_mart
from stockwright.jobs.forecasts import (
    FIT_LOG,
    FORECAST,
    read_log_entries,
    store_forecast,
)
from stockwright.jobs.intake import QUALITY_REPORT, open_tables, store_report
from stockwright.jobs.marts import CORE_MARTS, MART_TABLES
from stockwright.jobs.runs import Run, open_job, run_steps, scheduled_time
from stockwright.jobs.snapshots import (
    HISTORIES,
    SKU_HISTORY,
    VENDOR_HISTORY,
    snapshot_master,
)
from stockwright.operators.alerts import with_health_signs
from stockwright.operators.check_suites import MART_CHECKS, SOURCE_CHECKS
from stockwright.operators.checks import run_checks
from stockwright.operators.fitting import ForecastSettings
from stockwright.operators.forecasting import DEFAULT_TOP_N, get_holdout_predictions
from stockwright.operators.relational import count_table_rows, cross_join_summaries
from stockwright.operators.vendors import best_and_worst_vendor
from stockwright.plans.network import SupplyNetwork
from stockwright.session import run_in_parallel
from stockwright.sources.schemas import ERP_TABLES
from stockwright.sources.scratch import materialize
from stockwright.sources.staging import stage_forecast
from stockwright.sources.store import Store

MART_REPORT = "mart_quality_report"

# Output tables of the daily run, keyed by the name of the standalone job that produces each.
DAILY_RESULTS = {
    **MART_TABLES,
    "vendor_contract_history": VENDOR_HISTORY,
    "sku_pricing_history": SKU_HISTORY,
    "forecast_top_series": FORECAST,
    "optimize_reorder_points": decisions.REORDER_POINTS,
    "score_vendors": decisions.VENDOR_SCORES,
    "detect_alerts": decisions.ALERTS,
    "alert_log": decisions.ALERT_LOG,
}


def _refresh_core(network: SupplyNetwork, store: Store, run: Run) -> None:
    raw_tables = open_tables(network, [*ERP_TABLES, "stockout_cost_overrides"])
    steps = {
        **{mart: partial(store_core_mart, network, store, mart) for mart in CORE_MARTS},
        **{
            name: partial(snapshot_master, network, store, name, run.at)
            for name in HISTORIES
        },
        QUALITY_REPORT: lambda: store_report(
            store, QUALITY_REPORT, run_checks(raw_tables, SOURCE_CHECKS)
        ),
    }
    run_steps(store, run, steps)


def _refresh_forecast_marts(network: SupplyNetwork, store: Store, run: Run) -> None:
    """Refresh the forecast marts. Accuracy uses the holdout, as the horizon has no actuals yet."""

    def publish_accuracy() -> None:
        holdout = get_holdout_predictions(read_log_entries(store, FIT_LOG, run)).drop(
            "actual_units"
        )
        forecast = stage_forecast(holdout.withColumn("model_run_id", F.lit(run.id)))
        store.publish(
            MART_TABLES["forecast_accuracy"], network.forecast_accuracy(forecast)
        )

    def publish_recommendations() -> None:
        mart = network.reorder_recommendations(store.read(FORECAST))
        store.publish(MART_TABLES["reorder_recommendations"], mart)

    steps = {
        "forecast_accuracy": publish_accuracy,
        "reorder_recommendations": publish_recommendations,
    }
    run_steps(store, run, steps)


def _refresh_decisions(network: SupplyNetwork, store: Store, run: Run) -> None:
    """Refresh the decision tables from the stored marts to avoid rereading the fact tables."""
    marts = {mart: store.read(table) for mart, table in MART_TABLES.items()}
    recommendations = marts["reorder_recommendations"]
    scorecard = marts["vendor_scorecard"]
    optimizer_inputs = network.with_optimizer_inputs(recommendations)
    signals = with_health_signs(recommendations, marts["inventory_health"])
    steps = {
        decisions.REORDER_POINTS: partial(
            decisions.store_reorder_points, store, optimizer_inputs
        ),
        decisions.VENDOR_SCORES: partial(
            decisions.store_vendor_scores, store, scorecard
        ),
        decisions.ALERTS: partial(decisions.store_alerts, store, signals, run.at),
        MART_REPORT: lambda: store_report(
            store, MART_REPORT, run_checks(marts, MART_CHECKS)
        ),
    }
    run_steps(store, run, steps)


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
    run_at: datetime | None = None,
    top_n: int | None = DEFAULT_TOP_N,
    external_run_id: str | None = None,
) -> DataFrame:
    """Run the full daily pipeline: checks, history tables, marts, forecast, decisions and alerts.

    A missing table or column fails the job before any write; failed data quality checks do not.
    Rerunning with the same arguments resumes after the last completed step, so pass a later
    ``run_at`` to rebuild from corrected inputs. Returns each output table's row count.
    """
    network, store = open_job(spark, data_dir, out_dir, as_of, reuse=True)
    run_at = run_at or scheduled_time(network.as_of)
    run = Run.repeatable(
        run_at, data_dir, network.as_of, top_n, external_id=external_run_id
    )
    forecast_step = partial(
        store_forecast, network, store, ForecastSettings(top_n), run
    )

    _refresh_core(network, store, run)
    run_steps(store, run, {FORECAST: forecast_step})
    _refresh_forecast_marts(network, store, run)
    _refresh_decisions(network, store, run)
    return count_table_rows(
        {name: store.read(table) for name, table in DAILY_RESULTS.items()}
    )


def run_analysis(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: date | None = None,
    run_at: datetime | None = None,
    top_n: int | None = DEFAULT_TOP_N,
) -> DataFrame:
    """Store the forecast, reorder points, vendor scores and alerts; return a one-row summary."""
    network, store = open_job(spark, data_dir, out_dir, as_of)
    run = Run(run_at or scheduled_time(network.as_of))

    def store_reorder_points_and_alerts() -> list[DataFrame]:
        signals = materialize(network.signals)
        optimizer_inputs = network.with_optimizer_inputs(signals)
        return run_in_parallel(
            spark,
            [
                partial(decisions.store_reorder_points, store, optimizer_inputs),
                partial(decisions.store_alerts, store, signals, run.at),
            ],
        )

    forecast, vendor_scores, (reorder_points, alerts) = run_in_parallel(
        spark,
        [
            partial(store_forecast, network, store, ForecastSettings(top_n), run),
            lambda: decisions.store_vendor_scores(store, network.vendor_scorecard()),
            store_reorder_points_and_alerts,
        ],
    )
    return cross_join_summaries(
        forecast.agg(F.count("*").alias("forecast_rows")),
        decisions.savings_summary(reorder_points),
        vendor_scores.agg(F.count("*").alias("vendors_scored")),
        best_and_worst_vendor(vendor_scores),
        alerts.agg(F.count("*").alias("alert_count")),
    )
