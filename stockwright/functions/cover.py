"""Days of cover, and the stockout and obsolescence risk derived from it.

Demand is passed as ``units`` sold over a period of ``days`` rather than as a daily mean. This
needs only one division, so exactly 7 days of stock never evaluates to 6.999... days.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import (
    ColumnOrName,
    column,
    null_as_false,
    fill_null,
)

MAX_DAYS_OF_SUPPLY = 999.0

# Stockout risk bands as (exclusive upper bound on days of cover, score). The first match applies.
RISK_BANDS = ((7, 0.85), (14, 0.55), (30, 0.20))
MIN_RISK = 0.05
MAX_RISK = 1.0

# Minimum risk score for an imminent stockout, and the days of supply above which stock is excess.
IMMINENT_RISK = 0.85
EXCESS_DAYS = 180


def days_of_cover(on_hand: ColumnOrName, units: ColumnOrName, days: int = 1) -> Column:
    """Return the days until stock runs out at the given demand rate, or null without demand."""
    return F.try_divide(column(on_hand) * float(days), units)


def days_of_supply(
    on_hand: ColumnOrName,
    units: ColumnOrName,
    days: int = 1,
    cap: float = MAX_DAYS_OF_SUPPLY,
) -> Column:
    """Return days of cover capped at ``cap``. Null stock or no demand also returns ``cap``."""
    has_demand = column(units) > 0
    return F.least(
        F.when(has_demand, days_of_cover(on_hand, units, days)), F.lit(float(cap))
    )


def stockout_risk(
    on_hand: ColumnOrName,
    units: ColumnOrName,
    days: int = 1,
    bands: Sequence[tuple[float, float]] = RISK_BANDS,
) -> Column:
    """Return a risk score from 0.05 to 1 that increases as days of cover decrease.

    Zero on-hand stock scores 1. So does stock with no demand, since its risk cannot be assessed.
    """
    cover = days_of_cover(on_hand, units, days)
    risk = F.when((column(on_hand) == 0) | (fill_null(units, 0) == 0), MAX_RISK)
    for upper_bound, score in bands:
        risk = risk.when(cover < upper_bound, score)
    return risk.otherwise(MIN_RISK)


def is_slow_moving(
    on_hand: ColumnOrName,
    units: ColumnOrName,
    shelf_life_days: ColumnOrName,
    days: int = 90,
) -> Column:
    """Flag stock with no sales or with cover exceeding half its shelf life. Never null."""
    has_excess_cover = days_of_cover(on_hand, units, days) > column(shelf_life_days) / 2
    return (fill_null(units, 0) == 0) | null_as_false(has_excess_cover)
