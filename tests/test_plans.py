"""Tests that physical plans scale to large, skewed data: join strategies, pushdown and shuffles."""

import re
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stockwright.catalog import entry_points
from stockwright.operators.dimensions import with_dimensions, with_primary_vendor
from stockwright.operators.forecasting import select_active_series
from stockwright.operators.fulfilment import build_otif_lines
from stockwright.operators.history import SKU_PRICES_SPEC, build_history
from stockwright.operators.point_in_time import join_po_contract_as_of
from stockwright.operators.relational import get_latest_date, prefilter_by_keys
from stockwright.operators.vendors import approx_lead_time_percentiles
from stockwright.plans.network import SupplyNetwork
from stockwright.session import apply_tuning_defaults
from tests.support import assert_rows_equal, settings

QUERIES = {
    name: query
    for name, query in entry_points().items()
    if ".plans." in query.__module__
}

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "10m"}
SKEW_JOIN_CONF = NO_BROADCAST_CONF | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
}


@pytest.fixture
def plan_of(capsys):
    def get_formatted_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


@pytest.mark.parametrize("name", QUERIES)
def test_queries_avoid_cross_joins_unbounded_broadcasts_and_python_udfs(
    spark, awkward_dir, plan_of, monkeypatch, name
):
    monkeypatch.setattr("stockwright.operators.relational.MAX_BROADCAST_KEYS", 0)
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.findall("CartesianProduct|NestedLoop|Broadcast|EvalPython", plan)


@pytest.mark.parametrize(
    "name, column",
    [
        ("top_demand_series", "demand_date"),
        ("inventory_by_abc", "demand_date"),
        ("forecast_errors", "demand_date"),
        ("shipping_speed", "shipped_date"),
        ("backlog_aging", "order_date"),
        ("vendor_lead_times", "po_date"),
        ("open_po_units", "actual_arrival_date"),
    ],
)
def test_date_filter_is_pushed_down_to_scan(spark, awkward_dir, plan_of, name, column):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert re.search(rf"PushedFilters: .*GreaterThan\w*\({column}", plan)


def test_top_series_are_filtered_before_shuffle(spark, awkward_dir, plan_of):
    network = SupplyNetwork(spark, awkward_dir)
    plan = plan_of(select_active_series(network.demand, network.skus, top_n=5))
    join_to_scan_match = re.search(
        "BroadcastHashJoin LeftSemi(.*?)Scan parquet", plan, re.DOTALL
    )
    assert "Exchange" not in join_to_scan_match[1]
    assert re.search(r"PushedFilters: .*In\(sku_id", plan)


def test_aggregated_series_are_not_reshuffled_for_sku_join(spark, awkward_dir, plan_of):
    network = SupplyNetwork(spark, awkward_dir)
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(select_active_series(network.demand, network.skus, top_n=None))
    assert (
        "Exchange"
        not in re.search("SortMergeJoin(.*?)ObjectHashAggregate", plan, re.DOTALL)[1]
    )


@pytest.mark.parametrize(
    "limit, join", [(12, "SortMergeJoin"), (13, "BroadcastHashJoin")]
)
def test_history_join_strategy_depends_on_months_covered(
    spark, run, plan_of, monkeypatch, limit, join
):
    monkeypatch.setattr("stockwright.operators.relational.MAX_BROADCAST_KEYS", limit)
    cost_extracts = [
        {
            "sku_id": "a",
            "extracted_at": datetime(2025, month, 1),
            "unit_cost": float(month),
        }
        for month in (1, 12)
    ]
    with settings(spark, BROADCAST_CONF):
        plan = plan_of(run("inventory_value_as_of", sku_extracts=cost_extracts))
    assert set(re.findall(r"\w+Join", plan)) == {join}


def test_inventory_deduplication_and_price_join_share_one_shuffle(
    spark, awkward_dir, plan_of
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = plan_of(QUERIES["inventory_value_as_of"](spark, awkward_dir))
    assert len(re.findall(r"\) Exchange\nInput .*on_hand_units", plan)) == 1
    assert len(re.findall(r"\) Sort\nInput .*on_hand_units", plan)) == 1


def test_build_history_shuffles_once_with_only_extract_columns(
    spark, awkward_dir, plan_of
):
    extracts_df = SupplyNetwork(spark, awkward_dir).sku_extracts
    plan = plan_of(build_history(extracts_df, SKU_PRICES_SPEC))
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == [
        str(len(extracts_df.columns))
    ]


def test_orders_join_long_lived_and_intraday_prices_without_broadcast(
    spark, run, plan_of, monkeypatch
):
    def at_hour(hour):
        return datetime(2025, 3, 3, hour)

    sku = {"sku_id": "a", "category": "tools", "unit_cost": 1.0}
    price_extracts = [
        sku | {"extracted_at": at_hour(hour), "selling_price": price}
        for hour, price in ((0, 2.0), (9, 30.0), (12, 400.0))
    ]
    orders = [
        {
            "order_id": str(hour),
            "order_date": at_hour(hour),
            "sku_id": "a",
            "units_fulfilled": 1,
        }
        for hour in (8, 9, 11, 12)
    ]
    monkeypatch.setattr("stockwright.operators.relational.MAX_BROADCAST_KEYS", 0)
    with settings(spark, BROADCAST_CONF):
        margins_df = run(
            "order_margin_as_of", sku_extracts=price_extracts, fact_orders=orders
        )
        assert_rows_equal(
            margins_df, [(date(2025, 3, 1), "tools", 4, 4, 462.0, 4.0, 458.0)]
        )
    plan = plan_of(margins_df)
    assert "SortMergeJoin" in plan and not re.findall("Broadcast|HashJoin", plan)


def test_latest_date_lookup_is_cached(spark, awkward_dir, plan_of, monkeypatch):
    network = SupplyNetwork(spark, awkward_dir)
    get_latest_date(network.demand, "demand_date")
    monkeypatch.setattr(
        network.demand, "agg", lambda *_: pytest.fail("looked up again")
    )
    for df in (
        network.demand_rates,
        select_active_series(network.demand, network.skus, top_n=5),
    ):
        assert "Subquery" not in plan_of(df)


def test_only_recently_shipped_orders_are_shuffled(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["shipping_speed"](spark, awkward_dir))
    join_to_scan_match = re.search(
        "BroadcastHashJoin LeftSemi(.*?)Scan parquet", plan, re.DOTALL
    )
    assert "Exchange" not in join_to_scan_match[1]


def test_prefilter_above_broadcast_limit_prunes_rows_without_false_negatives(
    spark, monkeypatch
):
    monkeypatch.setattr("stockwright.operators.relational.MAX_BROADCAST_KEYS", 50)
    keys_df = spark.range(300).selectExpr("int(id) AS id")
    retained_ids = {
        row.id for row in prefilter_by_keys(spark.range(10_000), keys_df).collect()
    }
    assert retained_ids >= set(range(300)) and len(retained_ids) < 1500


@pytest.mark.parametrize(
    "name", ["daily_refresh", "stream_otif_monthly", "stream_stockout_alerts"]
)
def test_job_writes_avoid_cross_joins_and_unbounded_broadcasts(
    spark, awkward_dir, monkeypatch, name
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr("stockwright.operators.relational.MAX_BROADCAST_KEYS", 0)
    with settings(spark, NO_BROADCAST_CONF):
        entry_points()[name](spark, awkward_dir)
    assert plans and not re.findall(
        "CartesianProduct|NestedLoop|Broadcast|EvalPython", str(plans)
    )


def test_otif_prunes_orders_scan_to_two_columns(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["otif_monthly_trend"](spark, awkward_dir))
    assert "ReadSchema: struct<order_id:string,units_ordered:bigint>" in plan


def test_tuning_defaults_do_not_override_explicit_config(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "3")
    apply_tuning_defaults(session)
    assert session.conf.get("spark.sql.files.minPartitionNum") == "3"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def with_hot_key(df, id_column, num_copies=3000):
    """Skew the data by appending `num_copies` copies of one row, each with a new `id_column` value."""
    copies_df = df.dropna().orderBy(id_column).limit(1)
    copy_index = F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
    copies_df = copies_df.withColumn(id_column, copy_index).withColumn(
        id_column, F.md5(F.hex(id_column))
    )
    return df.union(copies_df).repartition(8)


@pytest.mark.parametrize(
    "look_up",
    [
        lambda n: build_otif_lines(with_hot_key(n.shipments, "shipment_id"), n.orders),
        lambda n: join_po_contract_as_of(
            with_hot_key(n.purchase_orders, "po_id"), n.contract_history
        ),
        lambda n: with_dimensions(
            with_hot_key(n.orders, "order_id"),
            n.skus,
            n.warehouses,
            n.vendors,
            n.service_levels,
        ),
        lambda n: with_primary_vendor(with_hot_key(n.skus, "sku_id"), n.vendors),
        lambda n: approx_lead_time_percentiles(
            with_hot_key(n.purchase_orders, "po_id", 100_000), n.vendors
        ).select("country", "po_quarter", "po_count"),
    ],
    ids=[
        "one order",
        "one vendor",
        "one SKU",
        "one primary vendor",
        "one vendor's lead times",
    ],
)
def test_skewed_join_key_is_split_across_tasks(spark, awkward_dir, plan_of, look_up):
    network = SupplyNetwork(spark, awkward_dir)
    with settings(spark, SKEW_JOIN_CONF):
        joined_df = look_up(network)
        rows = joined_df.collect()
    assert "skew=true" in plan_of(joined_df)
    assert_rows_equal(rows, look_up(network))
