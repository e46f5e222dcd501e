"""Tests for the three reorder point optimizers, checked against a pure-Python reference model."""

import math
from itertools import groupby
from random import Random
from statistics import NormalDist

import pytest

from stockwright.operators import optimizer
from stockwright.plans import reordering
from tests.support import assert_rows_equal, index_by_key, create_df

OPTIMIZER_INPUTS_SCHEMA = (
    "sku_id string, warehouse_id string, avg_daily_demand double, std_daily_demand double, "
    "lead_time_days bigint, holding_cost_per_unit_per_day double, "
    "stockout_penalty_per_unit double, target_service_level double, capacity_units bigint"
)
normal_quantile = NormalDist().inv_cdf


class ReferenceCostModel:
    """Pure-Python holding and stockout cost model for one SKU-warehouse row of optimizer inputs."""

    def __init__(self, row):
        (
            *key,
            demand,
            std,
            lead_time,
            holding_cost,
            self.penalty,
            service_level,
            self.capacity,
        ) = row
        self.key = tuple(key)
        self.mean = demand * lead_time
        self.carrying = holding_cost * lead_time
        self.spread = max(std * math.sqrt(lead_time), 1e-9)
        self.textbook = self.mean + normal_quantile(0.99) * std * math.sqrt(lead_time)
        self.floor = self.mean + normal_quantile(service_level) * self.spread
        self.ceiling = max(self.floor + 1, self.capacity / 2)

    def cost(self, reorder_point):
        safety_stock = reorder_point - self.mean
        z = safety_stock / self.spread
        expected_shortage = (
            self.spread * NormalDist().pdf(z)
            - safety_stock * math.erfc(z / math.sqrt(2)) / 2
        )
        return self.carrying * max(safety_stock, 0) + self.penalty * expected_shortage

    def best_of(self, grid_size):
        candidates = [
            self.floor + i * (self.ceiling - self.floor) / (grid_size - 1)
            for i in range(grid_size)
        ]
        min_cost = min(map(self.cost, candidates))
        return next(
            point for point in candidates if self.cost(point) <= min_cost + 1e-6
        )

    def point_at(self, shadow_price):
        if self.carrying <= 0 or self.carrying + shadow_price >= self.penalty:
            return self.floor
        unconstrained = self.mean + self.spread * normal_quantile(
            1 - (self.carrying + shadow_price) / self.penalty
        )
        return sorted([self.floor, unconstrained, self.ceiling])[1]


def collect_solvable_models(inputs_df):
    is_solvable = "avg_daily_demand > 0 AND lead_time_days >= 0"
    return [
        ReferenceCostModel(row)
        for row in inputs_df.filter(is_solvable)
        .dropna()
        .orderBy("warehouse_id")
        .collect()
    ]


@pytest.fixture(scope="module", params=["varied", "awkward"])
def inputs(request, spark, awkward_dir):
    if request.param == "awkward":
        return create_df(
            spark,
            OPTIMIZER_INPUTS_SCHEMA,
            reordering.optimizer_inputs(spark, awkward_dir).collect(),
        )
    rng = Random(3)
    choices = [
        [0.0, 0.5, 6.0, 20.0],
        [0.0, 1.0, 4.0, 15.0],
        [-1, 0, 2, 9, 9, 30],
        [None, 0.0, 1e-6, 0.0004, 0.003, 0.02, 2.0],
        [0.0, 2.0, 12.5, 400.0],
        [0.3, 0.9, 0.95, 0.98],
    ]
    rows = [
        (f"S{sku}", f"W{capacity}", *map(rng.choice, choices), capacity)
        for capacity in (0, 300, *range(2500, 6000, 250), 10**6)
        for sku in range(50)
    ]
    return create_df(spark, OPTIMIZER_INPUTS_SCHEMA, rows)


def test_grid_search_selects_lowest_cost_candidate_and_reports_savings(inputs):
    results = index_by_key(
        optimizer.optimize_reorder_points(inputs), "sku_id", "warehouse_id"
    )
    models = collect_solvable_models(inputs)
    assert results.keys() == {model.key for model in models}
    assert any(model.floor < model.best_of(25) < model.ceiling for model in models)
    for model in models:
        row = results[model.key]
        best_point = model.best_of(25)
        savings = model.cost(model.textbook) - model.cost(best_point)
        assert row.reorder_point_optimized == pytest.approx(best_point)
        assert row.reorder_point_textbook == pytest.approx(model.textbook)
        assert row.expected_total_cost == pytest.approx(
            model.cost(best_point), abs=1e-6
        )
        assert row.cost_savings_vs_textbook == pytest.approx(savings, abs=1e-6)


def test_newsvendor_solution_is_no_worse_than_fine_grid_search(inputs):
    results = index_by_key(
        optimizer.compute_newsvendor_reorder_points(inputs), "sku_id", "warehouse_id"
    )
    models = collect_solvable_models(inputs)
    assert results.keys() == {model.key for model in models}
    for model in models:
        _, _, reorder_point, cost, savings = results[model.key]
        is_holding_free = model.carrying <= 0 and model.carrying < model.penalty
        lower_bound = (
            min(model.mean, model.ceiling) if model.penalty > 0 else model.floor
        )
        expected_point = (
            model.ceiling if is_holding_free else max(model.point_at(0), lower_bound)
        )
        assert reorder_point == pytest.approx(expected_point)
        assert cost == pytest.approx(model.cost(reorder_point), abs=1e-6)
        assert savings == pytest.approx(
            model.cost(model.best_of(25)) - model.cost(reorder_point), abs=1e-6
        )
        if model.carrying > 0 and model.penalty > 0:
            assert cost <= model.cost(model.best_of(400)) + 1e-6


def test_shared_capacity_matches_per_warehouse_bisection(inputs):
    expected, shadow_prices = [], []
    for _, warehouse_models in groupby(
        collect_solvable_models(inputs), lambda model: model.key[1]
    ):
        warehouse_models = list(warehouse_models)
        capacity_limit = min(
            warehouse_models[0].capacity,
            sum(model.textbook for model in warehouse_models),
        )
        low, high = 0.0, 1000.0
        for _ in range(100):
            mid = (low + high) / 2
            is_feasible = (
                sum(model.point_at(mid) for model in warehouse_models) <= capacity_limit
            )
            low, high = (low, mid) if is_feasible else (mid, high)
        shadow_prices.append(high)
        expected += [
            (*model.key, float(capacity_limit), model.point_at(high))
            for model in warehouse_models
        ]
    assert (
        any(1e-12 < price < 1000 for price in shadow_prices) and 1000 in shadow_prices
    )
    assert_rows_equal(optimizer.optimize_with_shared_capacity(inputs), expected)


def test_reorder_point_increases_with_stockout_penalty_and_service_level(spark):
    policies = [(2.0, 0.9), (30.0, 0.9), (900.0, 0.9), (900.0, 0.99999)]
    rows = [
        (f"S{i}", "W", 8.0, 4.0, 9, 0.02, *policy, 300)
        for i, policy in enumerate(policies)
    ]
    result_df = optimizer.optimize_reorder_points(
        create_df(spark, OPTIMIZER_INPUTS_SCHEMA, rows)
    )
    reorder_points = [
        row.reorder_point_optimized for row in result_df.orderBy("sku_id").collect()
    ]
    assert reorder_points == sorted(set(reorder_points))


def test_skips_invalid_rows_without_failing(spark):
    rows = [
        ("valid", "W", 8.0, 4.0, 9, 0.02, 5.0, 0.9, 300),
        ("certain service", "W", 8.0, 4.0, 9, 0.02, 5.0, 1.0, 300),
        ("negative deviation", "W", 8.0, -4.0, 9, 0.02, 5.0, 0.9, 300),
        ("no penalty", "W", 8.0, 4.0, 9, 0.02, None, 0.9, 300),
    ]
    result_df = optimizer.optimize_reorder_points(
        create_df(spark, OPTIMIZER_INPUTS_SCHEMA, rows)
    )
    assert_rows_equal(result_df.select("sku_id"), [("valid",)])


def test_rejects_fewer_than_two_candidates(spark):
    with pytest.raises(ValueError, match="two candidates"):
        optimizer.optimize_reorder_points(
            create_df(spark, OPTIMIZER_INPUTS_SCHEMA, []), candidates=1
        )


def test_empty_input_returns_no_reorder_points(spark, empty_dir):
    assert reordering.newsvendor_reorder_points(spark, empty_dir).isEmpty()
    assert reordering.shared_capacity_reorder_points(spark, empty_dir).isEmpty()
