"""Sums, ratios and clamping with explicit handling of nulls and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName | float) -> Column:
    """Convert to a Column, treating a string as a column name and a number as a literal."""
    return F.col(value) if isinstance(value, str) else F.lit(value)


def fill_null(value: ColumnOrName, default: object) -> Column:
    """Replace nulls with the literal ``default``."""
    return F.coalesce(value, F.lit(default))


def null_as_false(condition: Column) -> Column:
    """Return the condition as a non-null boolean, treating null as false."""
    return fill_null(condition, False)


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp a value to ``low..high``. Unlike plain least and greatest, this preserves nulls."""
    return F.when(
        value.isNotNull(), F.least(F.greatest(value, F.lit(low)), F.lit(high))
    )


def positive_ratio(numerator: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Return the ratio if the divisor is positive, otherwise null."""
    divisor = column(divisor)
    return F.when(divisor > 0, F.try_divide(numerator, divisor))


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def total(value: ColumnOrName) -> Column:
    """Aggregate: return the sum of the non-null values, or 0 if there are none."""
    return fill_null(F.sum(value), 0)


def fraction_where(condition: Column) -> Column:
    """Aggregate: return the fraction of rows matching the condition, or null for empty input."""
    return F.try_divide(F.count_if(condition), F.count("*"))
