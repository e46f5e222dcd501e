"""Each injected level shift or trend change is reported once with its kind, and noise is ignored."""

from collections import Counter

import numpy as np

from stockwright.plans.demand_planning import demand_shifts
from tests.support import write_tables
from tests.test_forecasting import DAYS, WEEKDAY_EFFECTS, date_at_offset

T = np.arange(DAYS)
WEEKLY_FACTORS = 1 + np.resize(WEEKDAY_EFFECTS, DAYS) / 50
YEARLY_FACTORS = 1 + 0.4 * np.sin(2 * np.pi * T / 365.25)


def collect_demand_shifts(spark, base_dir, series):
    demand_rows = [
        (date_at_offset(t), sku_id, "W", round(units))
        for sku_id, daily_units in series.items()
        for t, units in enumerate(daily_units.tolist())
    ]
    skus = [
        {"sku_id": sku_id, "seasonality_flag": "seasonal" in sku_id}
        for sku_id in series
    ]
    data_dir = write_tables(
        base_dir, {"fact_demand_daily": demand_rows, "dim_skus": skus}
    )
    return demand_shifts(spark, data_dir).orderBy("sku_id", "shift_date").collect()


def test_noise_free_shifts_have_exact_date_and_magnitude(spark, tmp_path):
    series = {
        "bulk order": 20 + 5000 * (T == 300),
        "promotion": 50 + 30 * ((T >= 200) & (T < 260)),
        "small step": 100 + 5 * (T >= 400),
        "step": 20 + 20 * (T >= 400),
        "step, then turn": 300 - 100 * (T >= 150) + np.maximum(T - 500, 0),
        "too short": 10 + 90 * (T[:29] >= 15),
    }
    shifts = [
        (
            row.sku_id,
            row.shift_date,
            row.kind,
            round(row.level_change),
            round(row.slope_change, 2),
        )
        for row in collect_demand_shifts(spark, tmp_path, series)
    ]
    assert shifts == [
        ("promotion", date_at_offset(200), "step", 30, 0),
        ("promotion", date_at_offset(260), "step", -30, 0),
        ("step", date_at_offset(400), "step", 20, 0),
        ("step, then turn", date_at_offset(150), "step", -100, 0),
        ("step, then turn", date_at_offset(500), "turn", 0, 1),
    ]


def test_detects_noisy_steps_once_within_a_week_with_few_false_positives(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    series = {}
    changepoints = {}
    for index in range(50):
        for series_type, seasonality in (
            ("plain", WEEKLY_FACTORS),
            ("seasonal", WEEKLY_FACTORS * YEARLY_FACTORS),
        ):
            sku_id = f"{series_type} {index}"
            changepoints[sku_id] = int(rng.integers(40, DAYS - 40))
            series[sku_id] = rng.poisson(
                (20 + 20 * (T >= changepoints[sku_id])) * seasonality
            )
            series[f"steady {sku_id}"] = rng.poisson((0.2 + index) * seasonality)
    shifts = collect_demand_shifts(spark, tmp_path, series)
    shift_counts = Counter(row.sku_id for row in shifts)
    true_positives = [
        row
        for row in shifts
        if row.sku_id in changepoints
        and shift_counts[row.sku_id] == 1
        and row.kind == "step"
        if abs(row.shift_date - date_at_offset(changepoints[row.sku_id])).days <= 7
        and 15 < row.level_change < 25
    ]
    assert (
        len(true_positives) >= 95
        and len(shift_counts.keys() - changepoints.keys()) <= 2
    )
