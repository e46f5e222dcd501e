"""Tests for vendor scoring and the underlying distributed rank and quantile operators."""

from random import Random

import numpy as np
import pandas as pd
import pytest

from stockwright.operators.ranking import compute_exact_quantiles, with_rank
from stockwright.operators.reports import vendor_leaderboard
from stockwright.operators.vendors import Weights, best_and_worst_vendor, vendor_scores
from stockwright.plans.network import SupplyNetwork
from stockwright.sources.schemas import MissingInputError
from tests.support import assert_rows_equal, create_df, settings

SCORECARD_SCHEMA = (
    "vendor_id string, vendor_name string, contract_lead_time_days bigint, "
    "actual_lead_time_avg double, actual_lead_time_std double, late_arrival_rate double, "
    "defect_rate double"
)
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def scorecard(spark):
    rows = [
        ("early", "", 10, 7.0, 0.0, 0.0, 0.0),
        ("idle", "", 10, None, None, None, 0.0),
        ("middling", "", 10, 12.0, 4.0, 0.5, 0.03),
        ("no contract", "", 0, 12.0, 4.0, 0.5, 0.03),
        ("dreadful", "", 2, 90.0, 30.0, 1.0, 0.7),
        ("unrated", "", 10, 12.0, 4.0, 0.5, None),
    ]
    return create_df(spark, SCORECARD_SCHEMA, rows)


def test_scores_are_bounded_ties_share_rank_and_nulls_rank_last(scorecard):
    scores_df = vendor_scores(scorecard)
    expected = [
        ("early", 0.0, 1),
        ("idle", 0.0, 1),
        ("no contract", 24.0, 3),
        ("middling", 34.0, 4),
        ("dreadful", 100.0, 5),
        ("unrated", None, 6),
    ]
    assert_rows_equal(
        scores_df.select("vendor_id", "composite_score", "rank"), expected
    )
    assert_rows_equal(
        best_and_worst_vendor(scores_df), [("early", 0.0, "dreadful", 100.0)]
    )


def test_composite_score_uses_custom_weights(scorecard):
    scores_df = vendor_scores(
        scorecard.where("vendor_id = 'middling'"), Weights(0, 0, 0.25, 0.75)
    )
    assert_rows_equal(scores_df.select("composite_score"), [(37.5,)])


def test_scorecard_with_missing_columns_raises(scorecard):
    with pytest.raises(MissingInputError, match="defect_rate, late_arrival_rate"):
        vendor_scores(scorecard.drop("late_arrival_rate", "defect_rate"))


def test_leaderboard_falls_back_to_scorecard_without_scores(spark, awkward_dir):
    scorecard_df = SupplyNetwork(spark, awkward_dir).vendor_scorecard()
    leaderboard_df = vendor_leaderboard(scorecard_df, scores=None)
    assert (
        leaderboard_df.dtypes
        == vendor_leaderboard(scorecard_df, vendor_scores(scorecard_df)).dtypes
    )
    assert_rows_equal(leaderboard_df.select(scorecard_df.columns), scorecard_df)


@pytest.fixture(scope="module")
def values():
    """Return skewed rows: about a third share one value and most belong to one group."""
    rng = Random(5)
    rows = [
        (n, rng.choice("aaaab"), rng.choice([0.5, None, rng.random()]))
        for n in range(900)
    ]
    return [*rows, (900, "single", 2.0), (901, "only null", None)]


@pytest.mark.parametrize("method", ["min", "average"])
def test_ranks_are_exact_when_ties_span_partitions(spark, values, method):
    expected = pd.Series([v for _, _, v in values]).rank(
        method=method, na_option="bottom"
    )
    with settings(spark, NO_COALESCE_CONF):
        df = create_df(spark, "id int, grp string, value double", values)
        ranked_df = with_rank(
            df, "value", ["id"], "rank", average_ties=method == "average"
        )
    assert dict(ranked_df.select("id", "rank").collect()) == expected.to_dict()


def test_quantiles_are_exact_when_groups_span_partitions(spark, values):
    probabilities = {"least": 0.0, "tenth": 0.1, "median": 0.5, "most": 1.0}
    non_null_by_group = {
        g: [v for _, row_group, v in values if row_group == g and v is not None]
        for g in ("a", "b", "single")
    }
    expected = [
        (g, len(v), *np.quantile(v, list(probabilities.values())))
        for g, v in non_null_by_group.items()
    ]
    with settings(spark, NO_COALESCE_CONF):
        df = create_df(spark, "id int, grp string, value double", values)
        assert_rows_equal(
            compute_exact_quantiles(df, ["grp"], "value", ["id"], probabilities),
            expected,
        )
