"""Statuses and service metrics for customer orders, shipments and vendor deliveries."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import (
    ColumnOrName,
    column,
    positive_ratio,
    fraction_where,
)


def fulfillment_status(ordered: ColumnOrName, fulfilled: ColumnOrName) -> Column:
    """Classify an order as ``unfilled``, ``partial`` or ``complete`` (the fallback for nulls)."""
    fulfilled = column(fulfilled)
    return (
        F.when(fulfilled == 0, "unfilled")
        .when(fulfilled < column(ordered), "partial")
        .otherwise("complete")
    )


def arrival_status(expected: ColumnOrName, actual: ColumnOrName) -> Column:
    """Classify a delivery as ``on_time`` or ``late``. A null date counts as late."""
    return F.when(column(actual) <= column(expected), "on_time").otherwise("late")


def otif_status(
    promised: ColumnOrName,
    delivered: ColumnOrName,
    ordered: ColumnOrName,
    shipped: ColumnOrName,
) -> Column:
    """Return a shipment's on-time in-full (OTIF) status, comparing calendar dates.

    The result is ``on_time_in_full``, ``late_only``, ``short_only`` or ``late_and_short``. If any
    of the four inputs is null, the shipment is classified as ``late_and_short``.
    """
    is_late = F.datediff(delivered, promised) > 0
    is_short = column(shipped) < column(ordered)
    return (
        F.when(
            is_late != is_short, F.when(is_late, "late_only").otherwise("short_only")
        )
        .when(~(is_late | is_short), "on_time_in_full")
        .otherwise("late_and_short")
    )


def otif_rate(status: ColumnOrName = "otif_status") -> Column:
    """Aggregate: return the fraction of shipments whose :func:`otif_status` is on time in full."""
    return fraction_where(column(status) == "on_time_in_full")


def fill_rate(shipped: ColumnOrName, ordered: ColumnOrName) -> Column:
    """Aggregate: return units shipped divided by units ordered, or null if nothing was ordered."""
    return positive_ratio(F.sum(shipped), F.sum(ordered))
