"""Tests for reports and audits against small hand-computed examples, including boundary cases."""

from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_rows_equal
from tests.test_worked_examples import days_ago, march_datetime

JANUARY, FEBRUARY, MARCH, APRIL = (date(2025, month, 1) for month in (1, 2, 3, 4))


def stocked(sku, on_hand, warehouse="W", age=0, reserved=0):
    return days_ago(age), sku, warehouse, on_hand, reserved, 0


def make_demand_row(sku, units, age=0, warehouse="W"):
    return days_ago(age), sku, warehouse, units


def make_sku_row(sku, abc_class="A", **attributes):
    return {"sku_id": sku, "abc_class": abc_class, **attributes}


def make_warehouse_row(warehouse, region="North", capacity=None):
    return {"warehouse_id": warehouse, "region": region, "capacity_units": capacity}


def make_order_row(
    order_id,
    units_ordered,
    units_fulfilled,
    warehouse="W",
    placed=march_datetime(31),
    sku="S",
):
    return order_id, placed, sku, warehouse, "shop", units_ordered, units_fulfilled


def make_shipment_row(
    order_id,
    delivered_at,
    units=10,
    sku="S",
    warehouse="W",
    shipped_at=march_datetime(3),
):
    """Build a shipment row with a promised date of March 5 at 00:00."""
    shipment_id = f"{order_id} {delivered_at} {units} {sku} {warehouse} {shipped_at}"
    return (
        shipment_id,
        order_id,
        sku,
        warehouse,
        march_datetime(5),
        shipped_at,
        delivered_at,
        units,
    )


def make_purchase_order_row(vendor, placed, lead_time_days, units=1, cost=1.0):
    """Build a purchase order row with an expected lead time of 10 days."""
    arrival_date = (
        None if lead_time_days is None else placed + timedelta(lead_time_days)
    )
    po_id = f"{vendor} {placed} {lead_time_days} {cost}"
    return (
        po_id,
        placed,
        vendor,
        "S",
        "W",
        units,
        placed + timedelta(10),
        arrival_date,
        cost,
    )


def forecast(forecast_date, sku, units, warehouse="W", run_id="r"):
    return forecast_date, sku, warehouse, units, 0.0, 10.0, run_id


def test_latest_snapshot_rows(run):
    latest_rows = [stocked("S", 2, reserved=3)] * 2 + [stocked("T", None, age=14)]
    result = run(
        "latest_snapshot_rows",
        fact_inventory_snapshot=[*latest_rows, stocked("S", 9, age=7)],
    )
    assert_rows_equal(
        result,
        [(*row, available) for row, available in zip(latest_rows, [-1, -1, None])],
    )


def test_inventory_value_as_of(run):
    unit_costs = [
        (march_datetime(3), 2.0),
        (march_datetime(10, 1), 7.0),
        (march_datetime(20), None),
    ]
    result = run(
        "inventory_value_as_of",
        fact_inventory_snapshot=[
            (march_datetime(day).date(), "S", "W", 4, 0, 0)
            for day in (2, 3, 3, 10, 17, 24)
        ],
        sku_extracts=[
            make_sku_row(
                "S", extracted_at=extracted_at, unit_cost=cost, selling_price=5.0
            )
            for extracted_at, cost in unit_costs
        ],
    )
    assert_rows_equal(
        result.selectExpr("day(snapshot_date)", "on_hand_value_usd", "unit_margin"),
        [
            (2, None, None),
            (3, 8.0, 3.0),
            (10, 8.0, 3.0),
            (17, 28.0, -2.0),
            (24, None, None),
        ],
    )


WAREHOUSE_ROWS = [
    make_warehouse_row("W", capacity=100),
    make_warehouse_row("X", capacity=300),
    make_warehouse_row("Y", capacity=0),
    make_warehouse_row("Z", None),
]
INVENTORY_ROWS = [
    *[stocked("S", 130)] * 2,
    stocked("S", 110, age=7),
    stocked("T", -10, age=7),
    *[stocked("S", 1, warehouse) for warehouse in ("Y", "Z", "unlisted")],
]


def test_capacity_utilization(run):
    assert_rows_equal(
        run(
            "capacity_utilization",
            dim_warehouses=WAREHOUSE_ROWS,
            fact_inventory_snapshot=INVENTORY_ROWS,
        ),
        [
            ("W", "North", 100, 120, 1.2, 0.3),
            ("X", "North", 300, 0, 0.0, 0.3),
            ("Y", "North", 0, 1, None, 0.3),
            ("Z", None, None, 1, None, None),
        ],
    )


def test_capacity_breaches(run):
    result = run(
        "capacity_breaches",
        dim_warehouses=WAREHOUSE_ROWS,
        fact_inventory_snapshot=INVENTORY_ROWS,
    )
    assert_rows_equal(
        result, [("W", days_ago(0), 130, 100, 30), ("Y", days_ago(0), 1, 0, 1)]
    )


# Every SKU except "idle" sells one unit per day, so on-hand units equal days of supply.
ON_HAND_BY_SKU = {
    "owed": -1,
    "week": 7,
    "under 20": 19,
    "20": 20,
    "idle": 5,
    "classless": 500,
}
INVENTORY_TABLES = {
    "dim_warehouses": [make_warehouse_row("W")],
    "dim_skus": [
        make_sku_row(
            sku, None if sku == "classless" else "A", unit_cost=2.0, shelf_life_days=114
        )
        for sku in ON_HAND_BY_SKU
    ],
    "fact_inventory_snapshot": [
        *map(stocked, ON_HAND_BY_SKU, ON_HAND_BY_SKU.values()),
        stocked("20", 9, "other"),
    ],
    "fact_demand_daily": [
        make_demand_row(sku, 30, 90 * (sku == "idle")) for sku in ON_HAND_BY_SKU
    ],
}


def test_days_of_supply_histogram(run):
    expected = [("A", 0, 1), ("A", 1, 2), ("A", 2, 1), ("A", 50, 1)]
    assert_rows_equal(run("days_of_supply_histogram", **INVENTORY_TABLES), expected)


def test_risk_heatmap(run):
    mean_risk = (0.85 + 0.55 + 0.2 + 0.2 + 1) / 5
    assert_rows_equal(
        run("risk_heatmap", **INVENTORY_TABLES), [("North", "A", 5, mean_risk)]
    )


def test_inventory_filter_choices(run):
    expected = [("abc_class", "A"), ("region", "North")]
    assert_rows_equal(run("inventory_filter_choices", **INVENTORY_TABLES), expected)


def test_top_slow_movers(run):
    # At 30 units per 90 days, 19 units cover exactly half the shelf life, so are not slow-moving.
    result = run("top_slow_movers", **INVENTORY_TABLES)
    actual_df = result.select(
        "list_position", "sku_id", "days_of_supply_30d", "on_hand_value_usd"
    )
    assert_rows_equal(actual_df, [(1, "20", 20.0, 40.0), (2, "idle", 999.0, 10.0)])


# Daily demand has mean 2 and standard deviation 10, times each SKU's scale. With a 4-day lead time
# and a unit cost of 1250, each unit above the mean lead-time demand of 8 has a holding cost of 4.
# The stockout penalty is zero.
SCALES = {"S": 1, "T": 2, "U": 5}
Z_90 = 1.2815515655446
Z_99 = 2.3263478740408
SAFETY_COST = 4 * 20 * Z_90
SAVING = 4 * 20 * (Z_99 - Z_90)
REORDER_TABLES = {
    "dim_warehouses": [make_warehouse_row("W", capacity=2000)],
    "dim_vendors": [{"vendor_id": "V", "contract_lead_time_days": 4}],
    "dim_skus": [
        make_sku_row(sku, "C", unit_cost=1250.0, primary_vendor_id="V")
        for sku in SCALES
    ]
    + [make_sku_row("costless", primary_vendor_id="V")],
    "stockout_cost_overrides": [(sku, 0.0) for sku in SCALES],
    "fact_inventory_snapshot": list(
        map(stocked, [*SCALES, "costless"], [40, 82, 0, 0])
    ),
    "fact_demand_daily": [
        make_demand_row(sku, 10 * age * scale, age)
        for sku, scale in (SCALES | {"costless": 1}).items()
        for age in (1, 2, 3)
    ],
}


def test_replenishment_kpis(run):
    # T is exactly at its baseline reorder point of 2 * (8 + 1.65 * 20), so no reorder is due.
    assert_rows_equal(
        run("replenishment_kpis", **REORDER_TABLES), [(8 * SAVING, 8 * SAFETY_COST, 3)]
    )


def test_top_reorder_candidates(run):
    result = run("top_reorder_candidates", **REORDER_TABLES)
    assert_rows_equal(
        result.select("list_position", "sku_id", "cost_savings_vs_textbook"),
        [(1, "U", 5 * SAVING), (2, "S", SAVING), (3, "costless", None)],
    )


def test_reorder_point_distribution(run):
    assert_rows_equal(
        run("reorder_point_distribution", **REORDER_TABLES),
        [
            (
                "C",
                f"reorder_point_{method}",
                3,
                *[scale * (8 + 20 * z) for scale in (1, 1.5, 2, 3.5, 5)],
            )
            for method, z in (("optimized", Z_90), ("textbook", Z_99))
        ],
    )


def test_reorder_cost_curve(run):
    result = run(
        "reorder_cost_curve", **REORDER_TABLES | {"stockout_cost_overrides": []}
    )
    first, *middle, last = result.filter("sku_id = 'S'").orderBy("candidate").collect()
    # The class C stockout penalty is 2 per unit, and the normal loss at Z_90 is 0.047343.
    stockout_cost = 2 * 20 * 0.047343
    costs = SAFETY_COST, stockout_cost, SAFETY_COST + stockout_cost
    assert first[2:] == pytest.approx((0, 8 + 20 * Z_90, *costs), rel=1e-5)
    assert last[2:] == pytest.approx((24, 1000, 3968, 0, 3968)) and len(middle) == 23


def test_forecast_total(run):
    rows = [
        forecast(days_ago(age), "S", units)
        for age, units in ((0, 1.5), (29, 2.0), (30, 4.0))
    ]
    result = run(
        "forecast_total", planner_forecasts=[*rows, forecast(days_ago(1), "T", None)]
    )
    assert_rows_equal(result, [("S", "W", 3.5), ("T", "W", 0.0)])


def test_recent_history(run):
    demand_rows = [make_demand_row("S", 1, 2 * i) for i in range(121)] + [
        make_demand_row("S", 4),
        make_demand_row("T", 7, 500),
    ]
    result = run("recent_history", fact_demand_daily=demand_rows)
    expected = [("S", days_ago(2 * i), 1 if i else 5) for i in range(120)]
    actual_df = result.select("sku_id", "demand_date", result.columns[-1])
    assert_rows_equal(actual_df, [*expected, ("T", days_ago(500), 7)])


def test_dense_weekly_demand(run):
    # The demand data starts on a Sunday and ends on a Wednesday.
    result = run(
        "dense_weekly_demand",
        fact_demand_daily=[
            make_demand_row("S", 3, 10),
            make_demand_row("S", 5),
            make_demand_row("S", -1, 2),
        ],
    )
    assert_rows_equal(
        result,
        [
            ("S", "W", days_ago(16), 1, 3),
            ("S", "W", days_ago(9), 7, 0),
            ("S", "W", days_ago(2), 3, 4),
        ],
    )


def test_forecast_bias_trend(run):
    forecast_by_date = {
        JANUARY: 12.0,
        date(2025, 1, 31): 14.0,
        FEBRUARY: 9.0,
        MARCH: None,
        APRIL: 10.0,
    }
    result = run(
        "forecast_bias_trend",
        planner_forecasts=[
            forecast(day, "S", units) for day, units in forecast_by_date.items()
        ],
        fact_demand_daily=[(day, "S", "W", 5) for day in forecast_by_date] * 2,
    )
    assert_rows_equal(
        result,
        [(JANUARY, 2, 3.0, None), (FEBRUARY, 1, -1.0, -4.0), (APRIL, 1, 0.0, None)],
    )


# One observation per (SKU, warehouse): (age in days, forecast units, actual demand).
FORECAST_OBSERVATIONS = {
    ("at the limit", "W"): (0, 13.0, 10),
    ("poor", "W"): (6, 15.0, 10),
    ("poor", "X"): (7, 20.0, 10),
    ("unsold", "W"): (0, 5.0, 0),
    ("unknown", "W"): (0, 10.0, 10),
}
ACCURACY_TABLES = {
    "dim_skus": [
        make_sku_row(sku, category="tools")
        for sku in ("at the limit", "poor", "unsold")
    ],
    "planner_forecasts": [
        forecast(days_ago(age), sku, units, warehouse)
        for (sku, warehouse), (age, units, _) in FORECAST_OBSERVATIONS.items()
    ],
    "fact_demand_daily": [
        make_demand_row(sku, units, age, warehouse)
        for (sku, warehouse), (age, _, units) in FORECAST_OBSERVATIONS.items()
    ],
}


def test_degrading_forecasts(run):
    assert_rows_equal(
        run("degrading_forecasts", **ACCURACY_TABLES),
        [("r", "poor", "W", days_ago(6), 1, 0.5)],
    )


def test_accuracy_by_category(run):
    assert_rows_equal(
        run("accuracy_by_category", **ACCURACY_TABLES), [("tools", 0.6, 0.6, 3)]
    )


def test_worst_forecasts(run):
    ranked_rows = [
        ("poor", 1.0),
        ("poor", 0.5),
        ("at the limit", 0.3),
        ("unknown", 0.0),
        ("unsold", None),
    ]
    result = run("worst_forecasts", **ACCURACY_TABLES).select(
        "list_position", "sku_id", "wape"
    )
    assert_rows_equal(
        result, [(position, *row) for position, row in enumerate(ranked_rows, 1)]
    )


DELIVERY_TABLES = {
    "dim_warehouses": [
        make_warehouse_row("W"),
        make_warehouse_row("X"),
        make_warehouse_row("idle", None),
    ],
    "dim_skus": [make_sku_row("S", "B"), make_sku_row("T", "a")],
    "fact_orders": [
        make_order_row("whole", 10, 10),
        make_order_row("short", 10, 6, "X", march_datetime(2)),
        make_order_row("too old", 10, 0, "X", march_datetime(1, 23)),
        make_order_row("elsewhere", 3, 0, "unlisted"),
    ],
    "fact_shipments": [
        make_shipment_row("whole", march_datetime(5, 23)),
        make_shipment_row("short", march_datetime(4), 6),
        make_shipment_row("too old", march_datetime(6), warehouse="X"),
        make_shipment_row("unknown", None),
        make_shipment_row("unknown", march_datetime(4), sku="T", warehouse="unlisted"),
    ],
}


def test_otif_by_region_month(run):
    assert_rows_equal(
        run("otif_by_region_month", **DELIVERY_TABLES), [("North", MARCH, 4, 1, 0.25)]
    )


def test_service_attainment(run):
    assert_rows_equal(
        run("service_attainment", **DELIVERY_TABLES),
        [("B", 4, 0.25, 0.9, 0.9, False, True)],
    )


def test_order_backlog(run):
    result = run("order_backlog", **DELIVERY_TABLES).filter("backlog_count_30d > 0")
    assert_rows_equal(result, [("X", 1, 4), ("unlisted", 1, 3)])


def test_network_kpis(run):
    assert_rows_equal(run("network_kpis", **DELIVERY_TABLES), [(3, 26, 1 / 3, 4)])


def test_warehouse_ranking(run):
    result = run("warehouse_ranking", **DELIVERY_TABLES).drop(
        "warehouse_name", "region"
    )
    assert_rows_equal(
        result, [("W", 1.0, 0, 1, 2), ("X", 0.0, 4, 2, 1), ("idle", 0.0, 0, 3, 3)]
    )


def test_data_profile(run):
    assert_rows_equal(
        run(
            "data_profile",
            **DELIVERY_TABLES,
            fact_demand_daily=[
                make_demand_row("S", 1),
                make_demand_row("S", None, 700),
            ],
        ),
        [
            ("delivered_after_shipped", 0.8, False),
            ("late_shipments", 0.2, True),
            ("partial_orders", 0.25, True),
            ("demand_span_days", 700.0, True),
        ],
    )


def test_stage_shipments(run):
    result = run("stage_shipments", **DELIVERY_TABLES).select(
        "transit_days", "delivery_offset_days"
    )
    assert_rows_equal(result, [(2, 0), (1, -1), (3, 1), (None, None), (1, -1)])


def test_orphan_references(run):
    demand_rows = [
        make_demand_row("s", 1),
        make_demand_row("s", 1),
        make_demand_row(None, 1, warehouse="W "),
    ]
    assert_rows_equal(
        run("orphan_references", **DELIVERY_TABLES, fact_demand_daily=demand_rows),
        [
            ("fact_demand_daily", "sku_id", "s", 2),
            ("fact_demand_daily", "sku_id", None, 1),
            ("fact_demand_daily", "warehouse_id", "W ", 1),
            ("fact_orders", "warehouse_id", "unlisted", 1),
            ("fact_shipments", "warehouse_id", "unlisted", 1),
        ],
    )


def test_vendor_spend(run):
    latest_po_date = march_datetime(31, 12)
    orders = [
        make_purchase_order_row("V", latest_po_date - timedelta(age), 10, 2, cost)
        for age, cost in ((0, 1.5), (364, 4.0), (365, 9.0))
    ]
    result = run(
        "vendor_spend",
        fact_purchase_orders=[
            *orders,
            make_purchase_order_row("U", latest_po_date, 10, cost=None),
        ],
    )
    assert_rows_equal(result, [("V", 11.0), ("U", 0.0)])


def test_vendors_by_country(run):
    vendors = [
        ("late", "DE", 0.01),
        ("idle", "DE", 0.02),
        ("unrated", "de", None),
        ("x", None, 0.0),
    ]
    result = run(
        "vendors_by_country",
        dim_vendors=[
            {
                "vendor_id": vendor,
                "country": country,
                "defect_rate": defect_rate,
                "contract_lead_time_days": 10,
            }
            for vendor, country, defect_rate in vendors
        ],
        fact_purchase_orders=[make_purchase_order_row("late", march_datetime(1), 15)],
    )
    # Vendor "late" scores 0.3 * (50 + 100 + 10) and vendor "idle" scores 0.3 * 20.
    assert_rows_equal(result, [("DE", 2, 0.5, 27.0), ("de", 1, 0.0, None)])


def test_lead_time_shift_by_quarter(run):
    contract_lead_times = {march_datetime(1): 10, datetime(2025, 4, 1, 8): 20}
    orders = [
        (2, 28, 5),
        (3, 31, 12),
        (4, 1, 11),
        (4, 2, 25),
        (7, 1, None),
        (10, 1, 20),
    ]
    result = run(
        "lead_time_shift_by_quarter",
        vendor_extracts=[
            {
                "vendor_id": "V",
                "extracted_at": extracted_at,
                "contract_lead_time_days": days,
            }
            for extracted_at, days in contract_lead_times.items()
        ],
        fact_purchase_orders=[
            make_purchase_order_row("V", datetime(2025, *month_day, 9), days)
            for *month_day, days in orders
        ],
    )
    assert_rows_equal(
        result.drop("vendor_id"),
        [
            (JANUARY, 1, 10.0, 12.0, None, None),
            (APRIL, 2, 15.0, 18.0, 5.0, 6.0),
            (date(2025, 10, 1), 1, 20.0, 20.0, None, None),
        ],
    )


def test_lead_time_variability_correlation(run):
    lead_times_by_contract = {5: (10, 11), 10: (20, 21), 15: (10, 19), 20: (10, None)}
    result = run(
        "lead_time_variability_correlation",
        dim_vendors=[
            {"vendor_id": str(days), "contract_lead_time_days": days}
            for days in lead_times_by_contract
        ],
        fact_purchase_orders=[
            make_purchase_order_row(str(contract_days), march_datetime(1), days)
            for contract_days, actual_lead_times in lead_times_by_contract.items()
            for days in actual_lead_times
        ],
    )
    # Contract lead times rank 1, 2, 3 and lead time variability ranks 1.5, 1.5, 3.
    assert_rows_equal(result, [(3, 3**0.5 / 2, True)])


def test_weekly_swing(run):
    result = run(
        "weekly_swing",
        dim_skus=[
            make_sku_row("S", seasonality_flag=True),
            make_sku_row("T", seasonality_flag=False),
            make_sku_row("U"),
        ],
        fact_demand_daily=[
            *[
                make_demand_row("S", units, age)
                for units, age in ((10, 0), (20, 7), (None, 14), (5, 1))
            ],
            *[
                make_demand_row("T", 2),
                make_demand_row("T", -2, 1),
                make_demand_row("U", 9),
            ],
        ],
    )
    assert_rows_equal(result, [(True, 5.0, 15.0, 1.0), (False, -2.0, 2.0, None)])


def test_holiday_lift(run):
    demand_rows = [
        make_demand_row("S", 4),
        make_demand_row("T", 8),
        make_demand_row("S", None, 1),
        make_demand_row("S", 4, 2),
    ]
    result = run(
        "holiday_lift",
        {"peak_days": [days_ago(0), days_ago(1)]},
        fact_demand_daily=demand_rows,
    )
    assert_rows_equal(result, [(1, 6.0, 5.0, 1.2, False)])


def test_stage_vendors(run):
    vendor = ("V", " Name ", "de", 0, 1.5, None, 0.25)
    result = run("stage_vendors", dim_vendors=[(*vendor, march_datetime(1, 23))])
    assert_rows_equal(result, [(*vendor, MARCH)])


def test_stage_orders(run):
    status_by_units = {
        (0, 0): "unfilled",
        (5, -1): "partial",
        (5, 5): "complete",
        (5, None): "complete",
    }
    orders = [
        make_order_row(str(units), *units, placed=march_datetime(1, 23))
        for units in status_by_units
    ]
    result = run("stage_orders", fact_orders=orders)
    assert_rows_equal(
        result.select("order_id", "order_at", "order_date", "fulfillment_status"),
        [
            (str(units), march_datetime(1, 23), MARCH, status)
            for units, status in status_by_units.items()
        ],
    )


def test_stage_purchase_orders(run):
    orders = [
        make_purchase_order_row("V", march_datetime(1), days)
        for days in (8, 10.9, 11, None)
    ]
    result = run("stage_purchase_orders", fact_purchase_orders=orders)
    assert_rows_equal(
        result.select("arrival_offset_days", "arrival_status"),
        [(-2, "on_time"), (0, "on_time"), (1, "late"), (None, "late")],
    )


def test_orders_with_dimensions(run):
    orders = [
        make_order_row("known", 1, 1),
        make_order_row("lower case", 2, 2, sku="s"),
        make_order_row("nowhere", 3, 3, None),
    ]
    result = run("orders_with_dimensions", **REORDER_TABLES, fact_orders=orders)
    assert_rows_equal(
        result.select(
            "order_id", "region", "contract_lead_time_days", "target_service_level"
        ),
        [
            ("known", "North", 4, 0.9),
            ("lower case", "North", None, None),
            ("nowhere", None, 4, 0.9),
        ],
    )
