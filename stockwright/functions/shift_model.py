"""Changepoint detection for level shifts and trend changes in a demand series.

A series is modelled as a linear trend plus calendar effects plus a few shifts, each a step or a
ramp that may start on any day. Shifts are added by greedy forward selection while the improvement
in fit exceeds a noise threshold. After each addition the existing shifts are re-estimated, so a
single event yields a single shift.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from stockwright.functions.demand_model import Effects

SHIFT_OUTPUTS = ("level_change", "slope_change")

# Minimum segment length: a level must last this many days, and a shift needs as many on each side.
SETTLING_DAYS = 14

# Fraction of days to clip: those furthest from the rolling median, such as bulk orders.
_OUTLIER_FRACTION = 0.02

# A shift must reduce the squared error by more than this factor * noise variance * log(days).
_EVIDENCE_THRESHOLD = 3.0

# Demand is integer-valued, so the rounding error variance is a lower bound on the noise variance.
_ROUNDING_VARIANCE = 1 / 12

# Maximum search passes for a multiplicative series, and effect rescalings before each pass.
_SEARCHES, _RESCALINGS = 4, 2


def _clip_outliers(series: np.ndarray) -> np.ndarray:
    padded = np.pad(series, SETTLING_DAYS, "reflect")
    rolling_median = np.median(
        sliding_window_view(padded, 2 * SETTLING_DAYS + 1), axis=1
    )
    limit = np.quantile(
        np.abs(series - rolling_median), 1 - _OUTLIER_FRACTION, method="lower"
    )
    return rolling_median + np.clip(series - rolling_median, -limit, limit)


def _shift_dot_products(rows: np.ndarray) -> np.ndarray:
    """Return dot products of daily values with every step regressor, then every ramp regressor."""
    steps = np.cumsum(rows[..., ::-1], axis=-1)
    ramps = np.cumsum(steps, axis=-1) - steps
    return np.concatenate([steps[..., ::-1], ramps[..., ::-1]], axis=-1)


class _ShiftRegression:
    """Shift regression for one series. Steps are encoded as ``day``, ramps as ``day + n_days``."""

    def __init__(self, series: np.ndarray, calendar: np.ndarray) -> None:
        """``calendar`` holds regressors whose coefficients have a standard normal prior."""
        self._series = series
        self._day = np.arange(len(series))
        n_days = len(series)
        self._calendar = calendar
        self._daily_noise = max(
            np.mean((series[7:] - series[:-7]) ** 2) / 2, _ROUNDING_VARIANCE
        )
        days_left = n_days - self._day.astype(float)
        self._squares = np.concatenate(
            [days_left, (days_left - 1) * days_left * (2 * days_left - 1) / 6]
        )

    def _solve(self, shifts: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the design matrix, the inverse penalised Gram matrix and the coefficients."""
        n_days = len(self._day)
        shift_regressors = [
            (
                self._day >= shift
                if shift < n_days
                else np.maximum(self._day - shift + n_days, 0)
            )
            for shift in shifts
        ]
        design = np.vstack(
            [*shift_regressors, np.ones(n_days), self._day / n_days, self._calendar]
        )
        is_calendar = np.arange(len(design)) >= len(shifts) + 2
        gram_inv = np.linalg.inv(
            design @ design.T + np.diag(is_calendar * self._daily_noise)
        )
        return design, gram_inv, gram_inv @ (design @ self._series)

    def sizes_and_trend(self, shifts: list[int]) -> tuple[np.ndarray, np.ndarray]:
        design, _, coefs = self._solve(shifts)
        return (
            coefs[: len(shifts)],
            coefs[: len(shifts) + 2] @ design[: len(shifts) + 2],
        )

    def _best_addition(self, shifts: list[int]) -> list[int]:
        """Return the shift that most reduces the squared error, or ``[]`` if not significant."""
        design, gram_inv, coefs = self._solve(shifts)
        residuals = self._series - coefs @ design
        n_days = len(self._day)
        cross_products = _shift_dot_products(design)
        orthogonal_norm_sq = self._squares - (
            cross_products * (gram_inv @ cross_products)
        ).sum(axis=0)
        is_candidate = np.tile(
            (self._day >= SETTLING_DAYS) & (self._day <= n_days - SETTLING_DAYS), 2
        )
        for shift in shifts:
            is_candidate[shift - SETTLING_DAYS + 1 : shift + SETTLING_DAYS] = False
        gains = (
            is_candidate
            * _shift_dot_products(residuals) ** 2
            / np.maximum(orthogonal_norm_sq, 1e-6)
        )

        # Daily demand is autocorrelated, so also estimate the noise from weekly residual sums.
        weekly_residuals = np.convolve(residuals, np.ones(7), "valid")
        long_run_var = (
            np.median((weekly_residuals[7:] - weekly_residuals[:-7]) ** 2) / 7
        )
        noise_var = max(
            (residuals @ residuals - gains.max()) / n_days,
            long_run_var,
            _ROUNDING_VARIANCE,
        )
        return (
            [int(gains.argmax())]
            if gains.max() > _EVIDENCE_THRESHOLD * np.log(n_days) * noise_var
            else []
        )

    def shifts(self) -> list[int]:
        shifts = []
        for _ in range(len(self._day) // SETTLING_DAYS):
            if not (added := self._best_addition(shifts)):
                break
            shifts += added
            for _ in range(3 * len(shifts)):
                shifts = shifts[1:] + self._best_addition(shifts[1:])
        return shifts


def _detect_series_shifts(
    series: np.ndarray, calendar: np.ndarray, multiplicative: bool
) -> dict[int, float]:
    """Return a mapping from each detected shift to its magnitude.

    Multiplicative effects scale with the trend, which itself depends on the shifts. The search
    therefore starts from a linear trend and is repeated with the updated trend estimate.
    """
    regression = _ShiftRegression(series, calendar * np.abs(series).mean())
    shifts = []
    for _ in range(_SEARCHES if multiplicative else 1):
        for _ in range(_RESCALINGS if multiplicative else 0):
            regression = _ShiftRegression(
                series, calendar * regression.sizes_and_trend(shifts)[1]
            )
        shifts, previous_shifts = sorted(regression.shifts()), shifts
        if shifts == previous_shifts:
            break
    return dict(zip(shifts, regression.sizes_and_trend(shifts)[0]))


def find_shifts(
    history: np.ndarray, effects: Effects, multiplicative: bool
) -> dict[str, np.ndarray]:
    """Return level changes (in units) and slope changes per ``history`` row and ``effects`` day."""
    n_days = history.shape[1]
    changes = np.zeros((len(history), 2, effects.values.shape[1]))
    calendar = effects.values[:, :n_days] * effects.prior[:, None]
    for series, series_changes in zip(map(_clip_outliers, history), changes):
        for shift, magnitude in _detect_series_shifts(
            series, calendar, multiplicative
        ).items():
            series_changes[divmod(shift, n_days)] = magnitude
    return dict(zip(SHIFT_OUTPUTS, changes.swapaxes(0, 1)))
