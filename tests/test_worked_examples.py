"""Tests for queries on small inputs against hand-computed results, including boundary cases."""

from datetime import date, datetime, timedelta

from stockwright.operators.backtests import backtest_reorder_points
from tests.support import assert_rows_equal, create_df

LAST_DAY = date(2025, 12, 31)


def days_ago(days):
    return LAST_DAY - timedelta(days)


def march_datetime(day, hour=0):
    return datetime(2025, 3, day, hour)


def count(snapshot_date, on_hand, sku="S"):
    return snapshot_date, sku, "W", on_hand, 0, 0


def test_vendor_delay_impact(run):
    arrivals = [
        ("V", "S", 10, 15),
        ("V", "S", 12, 14),
        ("U", "T", 10, 11),
        ("punctual", "S", 10, 10),
    ]
    orders = [(9, 1), (10, 2), (13, 4), (14, 0), (15, 8)]
    result = run(
        "vendor_delay_impact",
        fact_purchase_orders=[
            (
                str(n),
                march_datetime(1),
                vendor,
                sku,
                "W",
                5,
                march_datetime(due_day),
                march_datetime(arrival_day, 9),
                1.0,
            )
            for n, (vendor, sku, due_day, arrival_day) in enumerate(arrivals)
        ],
        fact_orders=[
            (str(day), march_datetime(day, 8), "S", "W", "shop", 9, 9 - shortfall)
            for day, shortfall in orders
        ],
    )
    assert_rows_equal(result, [("V", 2, 2, 6), ("U", 1, 0, 0)])


def test_vendor_score_trend(run):
    def make_purchase_order_row(vendor, po_date, lead_time_days):
        arrival_dates = po_date + timedelta(10), po_date + timedelta(lead_time_days)
        return f"{vendor}{po_date}", po_date, vendor, "S", "W", 1, *arrival_dates, 1.0

    result = run(
        "vendor_score_trend",
        dim_vendors=[
            {"vendor_id": vendor, "contract_lead_time_days": 10, "defect_rate": 0.01}
            for vendor in "UV"
        ],
        fact_purchase_orders=[
            make_purchase_order_row("U", datetime(2024, 3, 31), 15),
            make_purchase_order_row("V", datetime(2024, 4, 1), 10),
            make_purchase_order_row("V", march_datetime(5), 10),
        ],
    )
    # U scores 0.3 * (50 + 100 + 10), V 0.3 * 10. U's order misses the March 2025 window by a day.
    assert_rows_equal(
        result,
        [
            (date(2024, 3, 1), 1, 48.0, None, 1.0),
            (date(2024, 4, 1), 2, 43.5, -4.5, 0.5),
            (date(2025, 3, 1), 1, 3.0, None, 0.0),
        ],
    )


def test_projected_shortfalls(run):
    forecasts_by_sku = {"S": [99.0, 10.0, None, 1.0, -5.0], "lasts": [0.0, 4.0, 6.0]}
    result = run(
        "projected_shortfalls",
        fact_inventory_snapshot=[
            count(days_ago(2), 10, sku) for sku in forecasts_by_sku
        ],
        planner_forecasts=[
            (days_ago(-days_ahead), sku, "W", units, None, None, "run")
            for sku in forecasts_by_sku
            for days_ahead, units in enumerate(forecasts_by_sku[sku])
        ],
    )
    assert_rows_equal(result, [("S", "W", 10, 0.0, date(2026, 1, 3), -1.0)])


def test_compare_forecast_runs(run):
    forecasts = [("z", 3, 99.0), ("b", 2, 15.0), ("b", 1, 3.0), ("a", 0, 18.0)]
    result = run(
        "compare_forecast_runs",
        fact_demand_daily=[
            (days_ago(age), "S", "W", units)
            for age, units in [(3, 1), (2, 10), (1, 0), (0, 10), (0, 10)]
        ],
        planner_forecasts=[
            (days_ago(age), "S", "W", units, None, None, run_id)
            for run_id, age, units in forecasts
        ],
    )
    assert_rows_equal(
        result, [("S", "W", "b", "a", 0.5, 0.1, -0.4, 0.8, 0.1, -0.7, 4.0, -2.0, -6.0)]
    )


def test_inventory_turnover(run):
    demand = [("S", 365, 999), ("S", 364, 140), ("S", 0, 10), ("T", 0, 10)]
    result = run(
        "inventory_turnover",
        fact_demand_daily=[
            (days_ago(age), sku, "W", units) for sku, age, units in demand
        ],
        fact_inventory_snapshot=[
            *[
                count(days_ago(age), units)
                for age, units in [(365, 999), (9, 130), (9, 130), (2, 70)]
            ],
            count(days_ago(2), 60, "T"),
        ],
    )
    assert_rows_equal(
        result,
        [
            ("S", "W", 150, 100.0, 1.5, 210.0, True),
            ("T", "W", 10, 60.0, 1 / 6, 180.0, False),
        ],
    )


def test_order_margin_as_of(run):
    prices = [(march_datetime(2), 1.0, 3.0), (march_datetime(9, 12), 2.0, 7.0)]
    orders = [
        (march_datetime(1), 5),
        (march_datetime(9, 11), 10),
        (march_datetime(9, 12), 100),
        (march_datetime(20), None),
    ]
    result = run(
        "order_margin_as_of",
        sku_extracts=[
            ("S", extracted_at, "saw", "tools", None, cost, price, 0.1, "A")
            for extracted_at, cost, price in prices
        ],
        fact_orders=[
            (str(order_at), order_at, "S", "W", "shop", 100, units)
            for order_at, units in orders
        ],
    )
    month = date(2025, 3, 1)
    assert_rows_equal(
        result,
        [
            (month, None, 1, 0, 0.0, 0.0, 0.0),
            (month, "tools", 3, 2, 730.0, 210.0, 520.0),
        ],
    )


def test_inventory_health_backfill(run):
    result = run(
        "inventory_health_backfill",
        fact_demand_daily=[
            (days_ago(age), "S", "W", units)
            for age, units in [(40, 500), (39, 20), (10, 40), (9, 20)]
        ],
        fact_inventory_snapshot=[
            count(days_ago(age), units)
            for age, units in [(50, 5), (10, 14), (10, 14), (9, 13)]
        ],
    )
    assert_rows_equal(
        result,
        [
            (days_ago(50), "S", "W", 5, 0, 999.0, 1.0),
            (days_ago(10), "S", "W", 14, 60, 7.0, 0.55),
            (days_ago(9), "S", "W", 13, 60, 6.5, 0.85),
        ],
    )


def test_order_otif_by_segment(run):
    shipments = [
        ("split", 4, 5),
        ("split", 6, 5),
        ("half late", 5, 5),
        ("half late", 9, 6),
    ]
    units_by_order = {"split": 10, "half late": 10, "unshipped": 5, "nothing": 0}
    result = run(
        "order_otif_by_segment",
        fact_orders=[
            (order_id, march_datetime(1), "S", "W", "shop", units, units)
            for order_id, units in units_by_order.items()
        ],
        fact_shipments=[
            (
                str(n),
                order_id,
                "S",
                "W",
                march_datetime(5),
                march_datetime(2),
                march_datetime(delivery_day, 23),
                units,
            )
            for n, (order_id, units, delivery_day) in enumerate(shipments)
        ],
    )
    assert_rows_equal(result, [("shop", date(2025, 3, 1), 3, 1, 2, 1, 1 / 3, 0.8)])


def test_stockout_losses(run):
    result = run(
        "stockout_losses",
        dim_skus=[{"sku_id": "S", "selling_price": 2.5}],
        fact_inventory_snapshot=[
            count(days_ago(age), units)
            for age, units in [(28, 0), (21, -1), (14, 3), (7, 0)]
        ],
        fact_demand_daily=[
            (days_ago(age), "S", "W", units)
            for age, units in [(29, 1), (28, 2), (15, 4), (14, 8), (0, 16)]
        ],
    )
    assert_rows_equal(
        result,
        [
            ("S", "W", days_ago(28), days_ago(14), 6, 15.0),
            ("S", "W", days_ago(7), None, 16, 40.0),
        ],
    )


def test_writedown_exposure(run):
    sku_attributes = {
        "category": "food",
        "unit_cost": 2.0,
        "storage_cost_per_unit_per_day": 0.1,
        "shelf_life_days": 30,
    }
    on_hand_by_sku = {"S": 100, "just sells": 60}
    result = run(
        "writedown_exposure",
        dim_skus=[sku_attributes | {"sku_id": sku} for sku in on_hand_by_sku],
        fact_inventory_snapshot=[
            count(days_ago(2), units, sku) for sku, units in on_hand_by_sku.items()
        ],
        fact_demand_daily=[
            (days_ago(age), sku, "W", 90)
            for sku in on_hand_by_sku
            for age in (0, 89, 90)
        ],
    )
    assert_rows_equal(result, [("S", "W", "food", 100, 30, 40.0, 80.0, 120.0)])


def test_bullwhip_ratio(run):
    result = run(
        "bullwhip_ratio",
        fact_demand_daily=[(days_ago(age), "S", "W", 10) for age in range(0, 365, 14)],
        fact_purchase_orders=[
            {
                "po_id": str(age),
                "po_date": datetime(2025, 12, 31) - timedelta(age),
                "sku_id": "S",
                "units_ordered": 20,
            }
            for age in range(0, 365, 28)
        ],
    )
    # Half of the 52 weeks have demand and a quarter have orders; 364-day-old rows are excluded.
    assert_rows_equal(result, [("S", 260, 260, 1.0, 3**0.5, 3**0.5)])


def test_reorder_point_backtest(spark):
    schema = (
        "sku_id string, warehouse_id string, target_service_level double, "
        "reorder_point_optimized double, reorder_point_textbook double, lead_time_days bigint"
    )
    reorder_points_df = create_df(spark, schema, [("S", "W", 0.9, 7.0, 11.0, 2)])
    demand_rows = [
        (days_ago(age), "S", "W", units)
        for age, units in enumerate([3, 4, 0, 1, 6, 5, 9, 9, 99])
    ]
    result = backtest_reorder_points(
        reorder_points_df, create_df(spark, "fact_demand_daily", demand_rows)
    )
    # Demand per cycle is 7, 1, 11 and 18 units; the oldest day is dropped as an incomplete cycle.
    assert_rows_equal(result, [("S", "W", 0.9, 7.0, 11.0, 4, 0.5, 0.75)])
