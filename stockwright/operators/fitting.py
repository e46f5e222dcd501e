"""Running the demand model on the executors.

Each series arrives as one row with its days in an array. A task holds one Arrow batch of such rows
at a time and fits it in small matrices, so its memory does not grow with the number of series.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

import stockwright
from stockwright.functions.calendar import (
    HolidayCalendar,
    holiday_days,
    us_federal_holidays,
)
from stockwright.functions.demand_model import (
    ModelSettings,
    calendar_effects,
    fit_series,
)
from stockwright.functions.shift_model import SHIFT_OUTPUTS, find_shifts
from stockwright.operators.demand import HOLDOUT_DAYS, MIN_TRAINING_DAYS
from stockwright.sources.scratch import materialize

# The fitting code travels with its tasks, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(stockwright)

HORIZON_DAYS = 30

# Yearly terms need a full year to learn from.
MIN_YEARLY_TRAINING_DAYS = 365

# Series that agree in these columns have the same regressors and are fitted as one matrix.
_FIT_GROUP_COLUMNS = ("first_day", "days", "is_seasonal", "yearly_seasonality")
_SERIES_PER_FIT = 64

# Stored series are small but slow to fit, and a small file is never shared between tasks.
_SERIES_PER_FILE = 2000


@dataclass(frozen=True)
class ForecastSettings:
    """What a forecast run covers. ``top_n=None`` means every active pair.

    Without ``seasonal_models``, seasonal SKUs get the same model as the others.
    """

    top_n: int | None = None
    horizon_days: int = HORIZON_DAYS
    holdout_days: int = HOLDOUT_DAYS
    model: ModelSettings = ModelSettings()
    holidays: HolidayCalendar = us_federal_holidays
    seasonal_models: bool = True

    def __post_init__(self) -> None:
        if self.horizon_days < 1 or self.holdout_days < 0:
            raise ValueError(
                "the horizon must be at least a day, and the holdout not negative"
            )


def has_yearly_terms(settings: ForecastSettings) -> Column:
    """Whether a series is seasonal and long enough for its model to get a yearly curve."""
    return F.col("is_seasonal") & (
        F.col("days") >= settings.holdout_days + MIN_YEARLY_TRAINING_DAYS
    )


def materialize_for_fitting(series: DataFrame) -> DataFrame:
    """Compute series once for several fits, with those of the same days and kind side by side.

    Setting up a matrix costs as much as fitting several series. In any other order, every Arrow
    batch would set up nearly all of them anew, most for a single series.
    """
    gathered = series.hint("rebalance", "first_date")
    in_order = gathered.sortWithinPartitions("first_date", "days", "is_seasonal")
    return materialize(in_order, _SERIES_PER_FILE)


def _fit_series_group(
    series: pa.RecordBatch, settings: ForecastSettings, outputs: Sequence[str]
) -> dict[str, np.ndarray]:
    """The models' daily values for series that agree in the :data:`_LAYOUT` columns."""
    first, days, multiplicative, yearly = (
        series[name][0].as_py() for name in _FIT_GROUP_COLUMNS
    )
    stop = first + days + settings.horizon_days
    holidays = holiday_days(settings.holidays, first, stop)
    effects = calendar_effects(np.arange(first, stop), holidays, yearly)
    units = series["units"].flatten().to_numpy().reshape(-1, days)
    history = units[:, : days - settings.holdout_days].astype(float)
    if tuple(outputs) == SHIFT_OUTPUTS:
        return find_shifts(history, effects, multiplicative)
    return fit_series(history, effects, multiplicative, settings.model)


def _fit_record_batch(
    series: pa.RecordBatch, settings: ForecastSettings, outputs: Sequence[str]
) -> pa.RecordBatch:
    """Append an array per output, which is empty for a series that is too short or fails.

    Only the last ``past_days`` of the history itself are sent back.
    """
    kept_days = series["kept_days"].to_numpy()[:, None]
    values = dict.fromkeys(outputs, np.empty((len(series), 0)))
    try:
        if kept_days.any():
            values = _fit_series_group(series, settings, outputs)
    except (np.linalg.LinAlgError, OverflowError):
        if len(series) > 1:
            alone = (series.slice(row, 1) for row in range(len(series)))
            return pa.concat_batches(
                [_fit_record_batch(one, settings, outputs) for one in alone]
            )
    finite = np.isfinite(sum(values[name] for name in outputs))
    wanted = (np.arange(finite.shape[1], 0, -1) <= kept_days) & finite.all(
        axis=1, keepdims=True
    )
    offsets = pa.array([0, *wanted.sum(axis=1).cumsum()], pa.int32())
    for name in outputs:
        series = series.append_column(
            name, pa.ListArray.from_arrays(offsets, values[name][wanted])
        )
    forgotten = max(series["days"][0].as_py() - series["past_days"][0].as_py(), 0)
    units = pc.list_slice(series["units"], forgotten)
    return series.set_column(series.schema.get_field_index("units"), "units", units)


def with_model_outputs(
    series: DataFrame,
    settings: ForecastSettings,
    outputs: Sequence[str],
    past_days: Column,
) -> DataFrame:
    """Add an array per output, for the last ``past_days`` and the horizon; empty if not fitted.

    The outputs are either some of the demand model's, or those of the search for shifts. ``units``
    is cut down to those past days, whose number may depend only on the series' length.
    """

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alike = defaultdict(list)
            for row, layout in enumerate(
                zip(*[batch[name].to_pylist() for name in _FIT_GROUP_COLUMNS])
            ):
                alike[layout].append(row)
            for rows in alike.values():
                for at in range(0, len(rows), _SERIES_PER_FIT):
                    yield _fit_record_batch(
                        batch.take(rows[at : at + _SERIES_PER_FIT]), settings, outputs
                    )

    training_days = F.col("days") - settings.holdout_days
    long_enough = training_days >= MIN_TRAINING_DAYS
    prepared = series.withColumns(
        {
            "yearly_seasonality": has_yearly_terms(settings),
            "first_day": F.unix_date("first_date"),
            "past_days": past_days,
            "kept_days": F.when(
                long_enough, past_days + settings.horizon_days
            ).otherwise(0),
        }
    )
    added = [StructField(name, ArrayType(DoubleType())) for name in outputs]
    return prepared.mapInArrow(fit, StructType([*prepared.schema, *added]))
