"""Aggregate forecast accuracy metrics. A metric is null where it is undefined."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import (
    ColumnOrName,
    column,
    positive_ratio,
    fraction_where,
)


def _error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    return column(forecast) - column(actual)


def mape(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the mean absolute percentage error over days with positive demand."""
    return F.avg(positive_ratio(F.abs(_error(actual, forecast)), actual))


def wape(
    actual: ColumnOrName, forecast: ColumnOrName, *, net_returns: bool = False
) -> Column:
    """Return total absolute error divided by total demand, so low-volume days do not dominate.

    The result is null unless total demand is positive. With ``net_returns``, a series whose
    returns exceed its sales gets a negative value instead.
    """
    divide = F.try_divide if net_returns else positive_ratio
    return divide(F.sum(F.abs(_error(actual, forecast))), F.sum(actual))


def bias(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the mean signed error. Positive values indicate over-forecasting."""
    return F.avg(_error(actual, forecast))


def interval_coverage(
    actual: ColumnOrName, lower: ColumnOrName, upper: ColumnOrName
) -> Column:
    """Return the fraction of actuals inside the prediction interval. A null bound is a miss."""
    return fraction_where(column(actual).between(column(lower), column(upper)))
