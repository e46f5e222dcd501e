"""Tests for the forecast accuracy, fulfilment and stock cover Column functions."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from stockwright.functions.accuracy import bias, interval_coverage, mape, wape
from stockwright.functions.arithmetic import clamp
from stockwright.functions.calendar import (
    month_index,
    month_start,
    us_federal_holidays,
    us_trading_calendar,
    timestamp_ntz_literal,
)
from stockwright.functions.cover import days_of_supply, is_slow_moving, stockout_risk
from stockwright.functions.fulfilment import (
    arrival_status,
    fill_rate,
    fulfillment_status,
    otif_rate,
    otif_status,
)
from tests.support import assert_expression_cases, assert_rows_equal, create_df


@pytest.mark.parametrize(
    "days, expected",
    [
        ([(8, 10.0), (40, 30.0)], (0.25, 0.25, -4.0)),
        ([(0, 3.0), (4, 5.0)], (0.25, 1.0, 2.0)),
        ([(0, 1.0), (0, 2.0)], (None, None, 1.5)),
        ([(-4, 1.0), (2, 1.0)], (0.5, None, 2.0)),
        ([(6, None), (2, 4.0)], (1.0, 0.25, 2.0)),
        ([], (None, None, None)),
    ],
    ids=[
        "plain",
        "a zero day",
        "no demand",
        "net returns",
        "a missing forecast",
        "no days",
    ],
)
def test_forecast_error_metrics(spark, days, expected):
    df = create_df(spark, "a bigint, f double", days)
    assert_rows_equal(
        df.agg(mape("a", "f"), wape("a", "f"), bias("a", "f")), [expected]
    )


def test_interval_coverage_is_inclusive_and_counts_null_bound_as_miss(spark):
    rows = [(1, 1, 3), (3, 1, 3), (4, 1, 3), (2, None, 3)]
    df = create_df(spark, "actual int, low int, high int", rows)
    assert_rows_equal(df.agg(interval_coverage("actual", "low", "high")), [(0.5,)])


def test_otif_status_compares_calendar_dates_and_treats_nulls_as_late_and_short(spark):
    due = datetime(2025, 3, 3)
    same_day = datetime(2025, 3, 3, 23)
    next_day = datetime(2025, 3, 4)
    cases = {
        (due, same_day, 5, 5): "on_time_in_full",
        (due, due, 5, 6): "on_time_in_full",
        (due, next_day, 5, 5): "late_only",
        (due, due, 5, 4): "short_only",
        (due, next_day, 5, 4): "late_and_short",
        (due, None, 5, 5): "late_and_short",
        (due, due, None, 5): "late_and_short",
    }
    schema = "p timestamp_ntz, d timestamp_ntz, o int, s int"
    assert_expression_cases(spark, schema, otif_status("p", "d", "o", "s"), cases)


def test_otif_and_fill_rates_accept_string_dates(spark):
    rows = [
        ("2025-03-03", "2025-03-02", 6, 6),
        *[("2025-03-03", "2025-03-09", 6, 2)] * 3,
    ]
    df = create_df(spark, "p string, d string, o int, s int", rows)
    rates = (otif_rate(otif_status("p", "d", "o", "s")), fill_rate("s", "o"))
    assert_rows_equal(df.agg(*rates), [(0.25, 0.5)])
    assert_rows_equal(df.limit(0).agg(*rates), [(None, None)])


def test_fulfillment_and_arrival_status(spark):
    fulfillment_cases = {
        (5, 0): "unfilled",
        (0, 0): "unfilled",
        (5, 4): "partial",
        (5, None): "complete",
    }
    assert_expression_cases(
        spark, "o int, f int", fulfillment_status("o", "f"), fulfillment_cases
    )
    due, next_day = date(2025, 1, 1), date(2025, 1, 2)
    arrival_cases = {
        (due, due): "on_time",
        (due, next_day): "late",
        (due, None): "late",
    }
    assert_expression_cases(
        spark, "e date, a date", arrival_status("e", "a"), arrival_cases
    )


def test_days_of_supply_is_capped(spark):
    cases = {
        (9, 60): 4.5,
        (-9, 60): -4.5,
        (9, 0): 999,
        (9, -1): 999,
        (None, 6): 999,
        (99, 1): 999,
    }
    assert_expression_cases(
        spark, "stock int, sold int", days_of_supply("stock", "sold", days=30), cases
    )


def test_stockout_risk_changes_exactly_at_thresholds(spark):
    cases = {(0, 9): 1, (5, 0): 1, (5, None): 1, (-1, 9): 0.85, (None, 9): 0.05}
    for daily_demand in range(1, 60):
        for threshold, risk_below, risk_at in (
            (7, 0.85, 0.55),
            (14, 0.55, 0.2),
            (30, 0.2, 0.05),
        ):
            cases[threshold * daily_demand - 1, 30 * daily_demand] = risk_below
            cases[threshold * daily_demand, 30 * daily_demand] = risk_at
        cases[daily_demand, daily_demand] = 0.05
    assert_expression_cases(
        spark, "stock int, sold int", stockout_risk("stock", "sold", days=30), cases
    )


def test_is_slow_moving_when_supply_exceeds_half_of_shelf_life(spark):
    cases = {
        (30, 90, 60): False,
        (31, 90, 60): True,
        (0, 0, None): True,
        (99, 1, None): False,
    }
    slow_moving_expr = is_slow_moving("stock", "sold", "life")
    assert_expression_cases(
        spark, "stock int, sold int, life int", slow_moving_expr, cases
    )


def test_clamp_preserves_null(spark):
    assert_expression_cases(
        spark, "x int", clamp(F.col("x"), 0, 9), {(-1,): 0, (10,): 9, (None,): None}
    )


def test_month_index_round_trips_to_month_start(spark):
    days = [date(1969, 12, 31), date(2024, 2, 29), date(2025, 1, 1)]
    cases = {(day,): day.replace(day=1) for day in days}
    assert_expression_cases(spark, "day date", month_start(month_index("day")), cases)


def test_timestamp_ntz_literal_preserves_time_in_dst_gap(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    assert_rows_equal(
        spark.range(1).select(timestamp_ntz_literal(dst_gap_time)), [(dst_gap_time,)]
    )


def test_us_holiday_calendars_for_2025():
    days = sorted(
        f"{day:%m-%d}" for days in us_federal_holidays(2025).values() for day in days
    )
    assert (
        " ".join(days)
        == "01-01 01-20 02-17 05-26 06-19 07-04 09-01 10-13 11-11 11-27 12-25"
    )
    assert us_trading_calendar(2025)["Black Friday"] == [date(2025, 11, 28)]
