"""Tests for SCD Type 2 history and as-of joins, checked against a row-by-row replay of the extracts."""

from datetime import datetime, time, timedelta

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from stockwright.jobs.snapshots import SKU_HISTORY, merge_extracts, sku_pricing_history
from stockwright.operators.history import (
    Scd2Spec,
    as_of_join,
    build_history,
    merge_history,
)
from stockwright.plans.network import SupplyNetwork
from stockwright.sources.store import Store
from tests.support import assert_rows_equal, create_df

EXTRACTS_SCHEMA = "id string, extracted_at timestamp_ntz, name string, price int"
PRICE_TRACKING = Scd2Spec("id", ("price",))
EXTRACT_TIMES = [
    datetime(2024, 12, 31, 18) + timedelta(hours=h)
    for h in (0, 6, 7, 7.5, 11, 900, 9000)
]

extract_rows_strategy = st.dictionaries(
    st.tuples(st.sampled_from("abcdef"), st.sampled_from(EXTRACT_TIMES)),
    st.tuples(st.sampled_from("xy"), st.sampled_from([None, 1, 2])),
    min_size=8,
).map(lambda extracts: [(*key, *values) for key, values in extracts.items()])
fast_hypothesis_settings = hypothesis.settings(
    max_examples=6, deadline=None, derandomize=True, phases=[hypothesis.Phase.generate]
)


def build_expected_history(rows):
    versions, current = [], {}
    for key, extracted_at, name, price in sorted(rows, key=lambda row: row[1]):
        if key in current and current[key][2] == price:
            continue
        if key in current:
            current[key][4] = extracted_at
        current[key] = [key, name, price, extracted_at, None]
        versions.append(current[key])
    return versions


@fast_hypothesis_settings
@hypothesis.given(extract_rows_strategy, st.sampled_from(EXTRACT_TIMES))
def test_incremental_merge_matches_full_rebuild(spark, rows, cutoff):
    extracts_df = create_df(spark, EXTRACTS_SCHEMA, rows + rows[:3])
    existing_df = build_history(
        create_df(spark, EXTRACTS_SCHEMA, [row for row in rows if row[1] < cutoff]),
        PRICE_TRACKING,
    )
    assert_rows_equal(
        build_history(extracts_df, PRICE_TRACKING), build_expected_history(rows)
    )
    assert_rows_equal(
        merge_history(existing_df, extracts_df, PRICE_TRACKING),
        build_expected_history(rows),
    )


@fast_hypothesis_settings
@hypothesis.given(extract_rows_strategy)
def test_as_of_join_matches_each_fact_to_effective_version(spark, rows):
    epsilon = timedelta(microseconds=1)
    timestamps = [
        None,
        datetime(2031, 1, 1),
        *EXTRACT_TIMES,
        *[ts - epsilon for ts in EXTRACT_TIMES],
    ]
    facts = [(key, ts) for key in [*"abcdef", "unknown", None] for ts in timestamps]

    def get_effective_version(key, ts):
        versions = [
            v[1:]
            for v in build_expected_history(rows)
            if v[0] == key and ts and v[3] <= ts
        ]
        return versions[-1] if versions else [None] * 4

    history_df = build_history(create_df(spark, EXTRACTS_SCHEMA, rows), PRICE_TRACKING)
    facts_df = create_df(spark, "id string, at timestamp_ntz", facts)
    joined_df = as_of_join(facts_df, history_df, "id", "at", ["name", "price"])
    assert_rows_equal(
        joined_df, [(*fact, *get_effective_version(*fact)) for fact in facts]
    )

    dated_facts_df = facts_df.withColumn("day", F.to_date("at"))
    joined_df = as_of_join(
        dated_facts_df, history_df, "id", "day", ["name", "price"]
    ).drop("day")
    start_of_day = {ts: ts and datetime.combine(ts, time()) for ts in timestamps}
    assert_rows_equal(
        joined_df,
        [(key, ts, *get_effective_version(key, start_of_day[ts])) for key, ts in facts],
    )


def test_build_history_ignores_duplicates_and_is_null_safe(spark):
    first, second, third = EXTRACT_TIMES[:3]
    rows = [("a", first, "x", None), ("a", second, "y", None), ("a", third, None, 1)]
    rows += [(None, first, "x", 1), (None, second, "x", None), ("b", None, "x", 1)]
    expected = [("a", "x", None, first, third), ("a", None, 1, third, None)]
    expected += [(None, "x", 1, first, second), (None, "x", None, second, None)]
    expected += [("b", "x", 1, None, None)]
    assert_rows_equal(
        build_history(create_df(spark, EXTRACTS_SCHEMA, rows * 3), PRICE_TRACKING),
        expected,
    )
    assert_rows_equal(
        build_history(create_df(spark, EXTRACTS_SCHEMA, []), PRICE_TRACKING), []
    )


def test_duplicates_of_conflicting_rows_add_no_versions(spark):
    rows = [("a", EXTRACT_TIMES[0], "x", 1), ("a", EXTRACT_TIMES[0], "x", 2)] * 3
    history_df = build_history(
        create_df(spark, EXTRACTS_SCHEMA, rows).coalesce(1), PRICE_TRACKING
    )
    assert_rows_equal(history_df.select("price"), [(1,), (2,)])


def test_distinct_as_of_join_drops_only_exact_duplicates(spark):
    history_df = build_history(
        create_df(spark, EXTRACTS_SCHEMA, [("a", EXTRACT_TIMES[0], "x", 1)]),
        PRICE_TRACKING,
    )
    days = [None, *[ts.date() for ts in EXTRACT_TIMES]]
    rows = [
        (key, day, units)
        for key in ("a", "A", None)
        for day in days
        for units in (1, 2, None)
    ]
    facts_df = create_df(spark, "id string, day date, units int", rows * 2)
    joined_df = as_of_join(facts_df, history_df, "id", "day", ["price"], distinct=True)
    assert_rows_equal(
        joined_df, as_of_join(facts_df.distinct(), history_df, "id", "day", ["price"])
    )


def test_history_merge_is_idempotent_and_atomic(spark, awkward_dir, out_dir):
    versions = sku_pricing_history(spark, awkward_dir, out_dir).collect()
    store = Store(spark, out_dir)
    next_extract_time = datetime(2026, 2, 1)
    folders_before = store.table(SKU_HISTORY).folders()
    failing_df = SupplyNetwork(spark, awkward_dir).sku_extracts.withColumns(
        {
            "extracted_at": F.expr(f"TIMESTAMP_NTZ '{next_extract_time}'"),
            "unit_cost": F.raise_error("stopped halfway").cast("double"),
        }
    )
    with pytest.raises(Exception, match="stopped halfway"):
        merge_extracts(store, SKU_HISTORY, failing_df, next_extract_time)
    assert_rows_equal(sku_pricing_history(spark, awkward_dir, out_dir), versions)
    assert store.table(SKU_HISTORY).folders() == folders_before
