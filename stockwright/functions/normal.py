"""Standard normal distribution functions as Column expressions, since Spark has no ``erf``.

The approximations are accurate to about 1e-15. Each references its argument many times, so pass a
named column or a lambda variable rather than a long expression.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ColumnOrName, column, fill_null

Rational = tuple[Sequence[float], Sequence[float]]

# Numerator and denominator coefficients of the quantile function, highest power first, from
# Wichura, "Algorithm AS 241: The Percentage Points of the Normal Distribution" (1988).
_QUANTILE_CENTRE = (
    (
        2509.0809287301226727,
        33430.575583588128105,
        67265.770927008700853,
        45921.953931549871457,
        13731.693765509461125,
        1971.5909503065514427,
        133.14166789178437745,
        3.387132872796366608,
    ),
    (
        5226.495278852854561,
        28729.085735721942674,
        39307.89580009271061,
        21213.794301586595867,
        5394.1960214247511077,
        687.1870074920579083,
        42.313330701600911252,
        1.0,
    ),
)
_QUANTILE_TAIL = (
    (
        7.7454501427834140764e-4,
        0.0227238449892691845833,
        0.24178072517745061177,
        1.27045825245236838258,
        3.64784832476320460504,
        5.7694972214606914055,
        4.6303378461565452959,
        1.42343711074968357734,
    ),
    (
        1.05075007164441684324e-9,
        5.475938084995344946e-4,
        0.0151986665636164571966,
        0.14810397642748007459,
        0.68976733498510000455,
        1.6763848301838038494,
        2.05319162663775882187,
        1.0,
    ),
)
_QUANTILE_FAR_TAIL = (
    (
        2.01033439929228813265e-7,
        2.71155556874348757815e-5,
        0.0012426609473880784386,
        0.026532189526576123093,
        0.29656057182850489123,
        1.7848265399172913358,
        5.4637849111641143699,
        6.6579046435011037772,
    ),
    (
        2.04426310338993978564e-15,
        1.4215117583164458887e-7,
        1.8463183175100546818e-5,
        7.868691311456132591e-4,
        0.0148753612908506148525,
        0.13692988092273580531,
        0.59983220655588793769,
        1.0,
    ),
)

# CDF coefficients in the same layout, from Cody, "Rational Chebyshev Approximations for the
# Error Function" (1969).
_CDF_CENTRE = (
    (
        0.065682337918207449113,
        2.2352520354606839287,
        161.02823106855587881,
        1067.6894854603709582,
        18154.981253343561249,
    ),
    (
        1.0,
        47.20258190468824187,
        976.09855173777669322,
        10260.932208618978205,
        45507.789335026729956,
    ),
)
_CDF_TAIL = (
    (
        1.0765576773720192317e-8,
        0.39894151208813466764,
        8.8831497943883759412,
        93.506656132177855979,
        597.27027639480026226,
        2494.5375852903726711,
        6848.1904505362823326,
        11602.651437647350124,
        9842.7148383839780218,
    ),
    (
        1.0,
        22.266688044328115691,
        235.38790178262499861,
        1519.377599407554805,
        6485.558298266760755,
        18615.571640885098091,
        34900.952721145977266,
        38912.003286093271411,
        19685.429676859990727,
    ),
)
_CDF_FAR_TAIL = (
    (
        0.02307344176494017303,
        0.21589853405795699,
        0.1274011611602473639,
        0.022235277870649807,
        0.001421619193227893466,
        2.9112874951168792e-5,
    ),
    (
        1.0,
        1.28426009614491121,
        0.468238212480865118,
        0.0659881378689285515,
        0.00378239633202758244,
        7.29751555083966205e-5,
    ),
)

_PEAK_DENSITY = 1 / math.sqrt(2 * math.pi)

# Above this z-score the density and tail probability underflow a double, so they can be skipped.
_UNDERFLOW_Z = 39.0


def _polynomial(x: Column, coefficients: Sequence[float]) -> Column:
    value = F.lit(coefficients[0])
    for coefficient in coefficients[1:]:
        value = value * x + coefficient
    return value


def _rational(x: Column, coefficients: Rational) -> Column:
    numerator, denominator = coefficients
    return F.try_divide(_polynomial(x, numerator), _polynomial(x, denominator))


def normal_density(z: ColumnOrName) -> Column:
    """Return the standard normal probability density at ``z``."""
    z = column(z)
    return F.exp(z * z * -0.5) * _PEAK_DENSITY


def normal_upper_tail(z: ColumnOrName) -> Column:
    """Return the survival function P(Z > z), with full relative precision even in the far tail."""
    z = column(z)
    abs_z, z_sq = F.abs(z), z * z
    inv_z_sq = 1 / z_sq
    tail_prob = F.exp(z_sq * -0.5) * F.when(
        z_sq <= 32, _rational(abs_z, _CDF_TAIL)
    ).otherwise((_PEAK_DENSITY - inv_z_sq * _rational(inv_z_sq, _CDF_FAR_TAIL)) / abs_z)
    upper_tail = (z < 0).cast("double") + F.signum(z) * tail_prob
    return F.when(abs_z <= 0.66291, 0.5 - z * _rational(z_sq, _CDF_CENTRE)).otherwise(
        upper_tail
    )


def normal_loss(z: ColumnOrName) -> Column:
    """Return the standard normal loss function, E[max(Z - z, 0)]."""
    z = column(z)
    return F.when(z > _UNDERFLOW_Z, 0.0).otherwise(
        normal_density(z) - z * normal_upper_tail(z)
    )


def normal_quantile(probability: ColumnOrName) -> Column:
    """Return the inverse CDF at ``probability``, or null unless 0 < probability < 1.

    All three approximations are evaluated before one is selected. Spark applies subexpression
    elimination only outside conditional branches, and without it the generated method is too large
    for the JVM to compile. For the same reason, avoid calling this inside a ``when``.
    """
    probability = column(probability)
    offset = probability - 0.5
    tail_arg = F.sqrt(-F.log(F.least(probability, 1 - probability)))
    abs_quantiles = F.array(
        _rational(fill_null(0.180625 - offset * offset, 0.0), _QUANTILE_CENTRE)
        * F.abs(offset),
        _rational(fill_null(tail_arg - 1.6, 0.0), _QUANTILE_TAIL),
        _rational(fill_null(tail_arg - 5, 0.0), _QUANTILE_FAR_TAIL),
    )
    region = (
        F.when(F.abs(offset) <= 0.425, 0).when(tail_arg <= 5, 1).when(tail_arg > 5, 2)
    )
    return F.signum(offset) * F.get(abs_quantiles, region)
