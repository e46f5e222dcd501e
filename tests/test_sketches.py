"""Tests that approximate queries stay within their documented error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from stockwright.operators.diagnostics import estimate_active_skus
from stockwright.operators.reports import approx_reorder_point_distribution
from stockwright.plans import demand_planning, procurement, reordering
from tests.support import assert_rows_equal, index_by_key, run_sql


def assert_quantiles(estimates, probabilities, values, error):
    sorted_values = sorted(values)
    last_index = len(values) - 1
    for estimate, probability in zip(estimates, probabilities, strict=True):
        low = max(math.floor((probability - error) * len(values)) - 1, 0)
        high = min(math.ceil((probability + error) * len(values)), last_index)
        assert sorted_values[low] <= estimate <= sorted_values[high]


def test_active_sku_estimate_is_exact_at_low_cardinality(spark, awkward_dir):
    exact_sql = """
        SELECT date_trunc('month', demand_date)::DATE AS month, warehouse_id,
            sum(units_demanded), count(DISTINCT sku_id)
        FROM fact_demand_daily WHERE units_demanded > 0 GROUP BY month, ROLLUP (warehouse_id)
    """
    estimated_df = demand_planning.approx_active_skus(spark, awkward_dir)
    assert_rows_equal(estimated_df, run_sql(awkward_dir, exact_sql).fetchall())


def test_high_cardinality_sku_estimate_is_accurate_and_ignores_duplicates_and_order(
    spark,
):
    demand_df = spark.range(120_000).selectExpr(
        "DATE '2025-05-05' AS demand_date",
        "string(id % 90000) AS sku_id",
        "string(id div 60000) AS warehouse_id",
        "1L AS units_demanded",
    )
    baseline_counts, counts_with_duplicates = (
        dict(estimate_active_skus(df).select("warehouse_id", "active_skus").collect())
        for df in (demand_df, demand_df.union(demand_df).repartition(5))
    )
    assert (
        baseline_counts
        == counts_with_duplicates
        == pytest.approx({"0": 60_000, "1": 60_000, None: 90_000}, rel=0.03)
    )


def test_lead_time_percentiles(spark, awkward_dir):
    lead_times_sql = """
        SELECT country, date_trunc('quarter', po_date)::DATE, list(days)
        FROM (SELECT *, actual_arrival_date::DATE - po_date::DATE AS days FROM fact_purchase_orders)
        JOIN dim_vendors USING (vendor_id)
        WHERE days IS NOT NULL AND country IS NOT NULL GROUP BY ALL
    """
    groups = {
        row[:2]: row[2] for row in run_sql(awkward_dir, lead_times_sql).fetchall()
    }
    estimates = procurement.approx_lead_time_percentiles(spark, awkward_dir).collect()
    assert {row[:2]: row.po_count for row in estimates} == {
        k: len(v) for k, v in groups.items()
    }
    for row in estimates:
        assert_quantiles(row[3:], (0.5, 0.9, 0.99), groups[row[:2]], error=0.0005)


def test_reorder_point_quartiles(spark, awkward_dir):
    large_df = spark.range(50_000).selectExpr(
        "'Z' abc_class", "'m' method", "sqrt(id) reorder_point"
    )
    points_df = (
        reordering.reorder_points_long(spark, awkward_dir)
        .select(large_df.columns)
        .union(large_df)
    )
    grouped_df = points_df.groupBy("abc_class", "method").agg(
        F.collect_list("reorder_point")
    )
    groups = {
        key: row[2]
        for key, row in index_by_key(grouped_df, "abc_class", "method").items()
    }
    estimates = reordering.approx_reorder_point_quartiles(spark, awkward_dir).collect()
    estimates += approx_reorder_point_distribution(large_df).collect()
    assert {row[:2] for row in estimates} == groups.keys()
    for row in estimates:
        values = groups[row[:2]]
        assert row.pair_count == len(values)
        assert (row.min_point, row.max_point) == (min(values), max(values))
        assert_quantiles(
            (row.q1, row.median, row.q3), (0.25, 0.5, 0.75), values, error=0.001
        )
