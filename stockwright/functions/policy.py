"""Safety stock and expected cost of a reorder-point policy under normally distributed demand."""

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ColumnOrName, column
from stockwright.functions.normal import normal_loss, normal_quantile

_INVALID_SERVICE_LEVEL_MESSAGE = (
    "a service level must lie strictly between 0 and 1, not %s"
)


def service_level_z(level: ColumnOrName | float) -> Column:
    """Return the z-score (safety factor) that avoids a stockout with probability ``level``.

    A level outside the open interval (0, 1) indicates a misconfigured policy and raises an error:
    immediately for a number, and at query execution for a column.
    """
    if isinstance(level, (int, float)):
        if not 0 < level < 1:
            raise ValueError(_INVALID_SERVICE_LEVEL_MESSAGE % level)
        return F.lit(NormalDist().inv_cdf(level))
    level = column(level)
    range_error = F.raise_error(F.format_string(_INVALID_SERVICE_LEVEL_MESSAGE, level))
    return F.coalesce(normal_quantile(level), F.when(level.isNotNull(), range_error))


def safety_stock(
    z: ColumnOrName | float, demand_std: ColumnOrName, lead_time: ColumnOrName
) -> Column:
    """Return safety stock for variable daily demand and a fixed lead time (null if negative)."""
    lead_time = column(lead_time)
    return F.when(lead_time >= 0, column(z) * F.sqrt(lead_time) * column(demand_std))


def safety_stock_variable_lead(
    z: ColumnOrName | float,
    demand: ColumnOrName,
    demand_std: ColumnOrName,
    lead_time: ColumnOrName,
    lead_time_std: ColumnOrName,
) -> Column:
    """Return safety stock for variable demand and lead time, or null if the variance is invalid."""
    lead_time_std = column(lead_time_std)
    variance = (
        column(lead_time) * column(demand_std) ** 2
        + (column(demand) * lead_time_std) ** 2
    )
    return F.when((lead_time_std >= 0) & (variance >= 0), column(z) * F.sqrt(variance))


def reorder_point(
    demand: ColumnOrName, lead_time: ColumnOrName, safety_stock_qty: ColumnOrName
) -> Column:
    """Return mean lead-time demand plus safety stock."""
    return column(demand) * column(lead_time) + column(safety_stock_qty)


def expected_holding_cost(
    safety_stock_qty: ColumnOrName, unit_holding_cost: ColumnOrName
) -> Column:
    """Return the cost of holding ``safety_stock_qty`` units above mean demand for one lead time."""
    safety_stock_qty = column(safety_stock_qty)
    return F.when(safety_stock_qty < 0, 0.0).otherwise(safety_stock_qty) * column(
        unit_holding_cost
    )


def expected_stockout_cost(
    z: ColumnOrName, sigma: ColumnOrName, penalty: ColumnOrName
) -> Column:
    """Return the penalty cost of the expected shortage during one lead time.

    ``sigma`` is the standard deviation of lead-time demand, and ``z`` is the safety stock in
    multiples of ``sigma``.
    """
    return column(penalty) * column(sigma) * normal_loss(z)
