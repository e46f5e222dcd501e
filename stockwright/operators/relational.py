"""General DataFrame helpers: trailing windows, filters, top-N selection and unions."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwright.functions.arithmetic import ColumnOrName
from stockwright.functions.calendar import month_index

# Broadcasting this many IDs takes tens of megabytes on each executor.
MAX_BROADCAST_KEYS = 500_000

# Maximum number of keys pushed down to a scan as an IN list.
MAX_IN_LIST_KEYS = 500

# Maps each DataFrame to a lock and its latest dates. Safe to cache as its files never change.
_LATEST_DATE_CACHE: WeakKeyDictionary = WeakKeyDictionary()


def get_latest_date(rows: DataFrame, date_column: str, minus_days: int = 0) -> Column:
    """Return the latest date less ``minus_days``. The lookup is eager and cached per DataFrame.

    The date is a literal, so comparisons with a stored column are pushed down to the Parquet scan,
    which can then skip earlier files and row groups.
    """
    lock, latest_dates = _LATEST_DATE_CACHE.setdefault(rows, (Lock(), {}))
    with lock:
        if date_column not in latest_dates:
            latest_dates[date_column] = rows.agg(F.max(date_column)).first()[0]
    return F.date_sub(F.lit(latest_dates[date_column]), minus_days)


def filter_trailing_window(rows: DataFrame, date_column: str, days: int) -> DataFrame:
    """Keep the table's last ``days`` days and add ``age``, the days before its latest date."""
    latest_date = get_latest_date(rows, date_column)
    recent_rows = rows.filter(F.col(date_column) > F.date_sub(latest_date, days))
    return recent_rows.withColumn("age", F.datediff(latest_date, date_column))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop rows that match none of ``keys`` ahead of a join, where possible without shuffling them.

    The keys are counted eagerly. A small set is broadcast for a semi join. A larger one is hashed
    into a bitmap with the same size limit, which allows false positives. If the bitmap would be
    nearly saturated, all rows are returned.
    """
    key_count = keys.count()
    key_columns = keys.columns
    if key_count <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(keys), key_columns, "left_semi")
    if key_count > 64 * MAX_BROADCAST_KEYS:
        return rows
    word_index = F.pmod(F.xxhash64(*key_columns), F.lit(MAX_BROADCAST_KEYS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.hash(*key_columns).bitwiseAND(63)
    )
    cast_keys = keys.select(
        *[F.col(name).try_cast(dict(rows.dtypes)[name]) for name in key_columns]
    )
    bitmap = cast_keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    is_bit_set = (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(bit_mask) != 0
    )
    return rows.join(F.broadcast(bitmap), is_bit_set, "left_semi")


def prefilter_sorted_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like :func:`prefilter_by_keys`, with data skipping for a table sorted by the first key."""
    sort_key = F.col(keys.columns[0])
    key_values = [
        value
        for (value,) in keys.select(sort_key).distinct().take(MAX_IN_LIST_KEYS + 1)
    ]
    if len(key_values) <= MAX_IN_LIST_KEYS:
        return rows.filter(sort_key.isin(key_values))
    return prefilter_by_keys(
        rows.filter(
            sort_key.between(*keys.agg(F.min(sort_key), F.max(sort_key)).first())
        ),
        keys,
    )


def hint_merge_join_if_large(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint unless the DataFrame is small. The rows are counted eagerly.

    Spark estimates the size of exploded rows from their compressed source files. Without the hint,
    it could broadcast data that takes many times that much memory on every executor.
    """
    return rows if rows.count() <= MAX_BROADCAST_KEYS else rows.hint("merge")


def filter_by_allowed_values(
    rows: DataFrame, **allowed_values: Collection[str] | None
) -> DataFrame:
    """Keep the rows where each named column holds an allowed value.

    ``None`` allows any non-null value, and an empty list allows nothing.
    """
    for name, values in allowed_values.items():
        column = F.col(name)
        rows = rows.filter(
            column.isNotNull() if values is None else column.isin(list(values))
        )
    return rows


def list_distinct_values(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the sorted, distinct, non-null values of ``columns`` as ``column_name`` and ``value``."""
    unpivoted = rows.unpivot([], list(columns), "column_name", "value")
    return unpivoted.dropna().distinct().orderBy("column_name", "value")


def select_top_n(rows: DataFrame, n: int, *order_by: ColumnOrName) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a 1-based ``list_position`` as the first column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        rows.orderBy(*order_by).limit(n).select(row_number.alias("list_position"), "*")
    )


def change_over_months(
    value_column: str, period_column: str, months: int = 1, within: Sequence[str] = ()
) -> Column:
    """Return the change in a value from ``months`` months earlier, or null if that period has no row.

    Intended for aggregates with one row per period, which keeps the window partitions small.
    """
    window = Window.partitionBy(*within).orderBy(month_index(period_column))
    return F.col(value_column) - F.max(value_column).over(
        window.rangeBetween(-months, -months)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row summaries into one row."""
    unioned = union_by_name(summaries)
    return unioned.agg(*[F.max(name).alias(name) for name in unioned.columns])


def with_label_columns(rows: DataFrame, **labels: str) -> DataFrame:
    """Prepend literal string columns that identify the rows' source after a union."""
    return rows.select(
        *[F.lit(label).alias(name) for name, label in labels.items()], "*"
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table, with ``table_name`` and ``row_count``."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
