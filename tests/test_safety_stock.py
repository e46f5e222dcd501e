"""Tests for the normal distribution Column functions and the safety stock formulas using them."""

import logging
import math
from statistics import NormalDist

import pytest
from pyspark.errors import SparkRuntimeException

from stockwright.functions.normal import normal_loss, normal_quantile, normal_upper_tail
from stockwright.functions.policy import (
    safety_stock,
    safety_stock_variable_lead,
    service_level_z,
)
from tests.support import assert_expression_cases, create_df


def test_normal_quantile_matches_inverse_cdf_including_tails(spark):
    probabilities = (
        [n / 200 for n in range(1, 200)]
        + [10.0**-n for n in range(3, 300, 9)]
        + [1 - 1e-13]
    )
    cases = {(p,): NormalDist().inv_cdf(p) for p in probabilities}
    null_cases = dict.fromkeys([(0.0,), (1.0,), (-2.0,), (3.0,), (None,)])
    assert_expression_cases(spark, "p double", normal_quantile("p"), cases | null_cases)


def test_normal_upper_tail_preserves_relative_precision(spark):
    df = create_df(spark, "z double", [(n / 16,) for n in range(-600, 590)])
    for z, tail in df.select("z", normal_upper_tail("z")).collect():
        assert tail == pytest.approx(math.erfc(z / math.sqrt(2)) / 2, rel=1e-12, abs=0)


def test_normal_loss_is_finite_for_extreme_z_scores(spark):
    cases = {(0.0,): NormalDist().pdf(0), (1e13,): 0.0, (-1e13,): 1e13, (None,): None}
    assert_expression_cases(spark, "z double", normal_loss("z"), cases)


@pytest.mark.parametrize("level", [0.0, 1.0, -0.2, 95.0])
def test_out_of_range_service_level_raises(spark, level):
    with pytest.raises(ValueError, match="strictly between"):
        service_level_z(level)
    with pytest.raises(SparkRuntimeException, match="strictly between"):
        create_df(spark, "level double", [(level,)]).select(
            service_level_z("level")
        ).collect()


def test_safety_stock_scales_with_square_root_of_lead_time(spark):
    cases = {(3, 4): 12, (3, 25): 30, (3, 0): 0, (0, 9): 0, (3, -1): None}
    assert_expression_cases(
        spark, "std int, lead int", safety_stock(2.0, "std", "lead"), cases
    )


def test_lead_time_variability_adds_in_quadrature(spark):
    cases = {
        (4, 3, 4, 0): 12,
        (4, 3, 4, 2): 20,
        (4, 3, 4, -2): None,
        (1, 3, -1, 1): None,
    }
    safety_stock_col = safety_stock_variable_lead(
        2.0, "mean", "std", "lead", "lead_std"
    )
    assert_expression_cases(
        spark, "mean int, std int, lead int, lead_std int", safety_stock_col, cases
    )
