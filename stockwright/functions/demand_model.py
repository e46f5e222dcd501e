"""Regression model fitted to each daily demand series.

Demand is a piecewise-linear trend combined with weekly, yearly and holiday effects, following
Taylor and Letham, "Forecasting at Scale" (2018). The posterior mode is found with a fixed number of
reweighted least-squares iterations and the prediction interval is computed in closed form, so
forecasts are deterministic across task retries. Each series is one row of a matrix; series share
the regressors but are fitted independently.
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np

CHANGEPOINTS = 25
WEEKLY_HARMONICS = 3
YEARLY_HARMONICS = 10
EFFECT_NAMES = ("weekly", "yearly", "holiday")

# Trend priors are relative to the peak value and length of the series.
OFFSET_PRIOR = 5.0
SLOPE_PRIOR = 0.5

# Prior standard deviation of a calendar effect, as a fraction of the demand level. Higher yearly
# harmonics get a tighter prior, which keeps seasonality smooth with only one or two years of data.
EFFECT_PRIOR = 0.3

# Clip residuals at this multiple of the mean absolute error to limit outliers such as bulk orders.
OUTLIER_LIMIT = 3.0

# Least-squares iterations per fit, and those before which a multiplicative model is relinearised.
NUM_ITERATIONS = 8
LINEARISATION_STEPS = (1, 4)


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for trend flexibility and prediction interval coverage.

    Changepoints are placed only in the first ``changepoint_range`` fraction of a series, so the
    forecast does not overfit noise in the most recent days.
    """

    changepoint_prior_scale: float = 0.05
    interval_width: float = 0.8
    changepoint_range: float = 0.8

    def __post_init__(self) -> None:
        if self.changepoint_prior_scale <= 0 or not 0 < self.interval_width < 1:
            raise ValueError(
                f"needs a positive prior scale and a width between 0 and 1: {self}"
            )
        if not 0 < self.changepoint_range <= 1:
            raise ValueError(f"the changepoint range must be a share above 0: {self}")


@dataclass(frozen=True)
class Effects:
    """Calendar regressors, each with daily values, a prior standard deviation and an effect name."""

    values: np.ndarray
    prior: np.ndarray
    name: np.ndarray


def calendar_effects(
    days: np.ndarray, holidays: list[list[int]], yearly: bool
) -> Effects:
    """Build Fourier terms and one indicator per holiday, for days counted from 1970-01-01."""
    indicators = (np.equal.outer(dates, days).any(axis=0) for dates in holidays)
    regressors = [(indicator, EFFECT_PRIOR, "holiday") for indicator in indicators]
    for trig_fn in (np.sin, np.cos):
        for k in range(1, WEEKLY_HARMONICS + 1):
            regressors.append(
                (trig_fn(2 * np.pi * k * days / 7), EFFECT_PRIOR, "weekly")
            )
        for k in range(1, YEARLY_HARMONICS + 1) if yearly else ():
            regressors.append(
                (trig_fn(2 * np.pi * k * days / 365.25), EFFECT_PRIOR / k**2, "yearly")
            )
    return Effects(*map(np.array, zip(*regressors)))


def fit_series(
    history: np.ndarray, effects: Effects, multiplicative: bool, settings: ModelSettings
) -> dict[str, np.ndarray]:
    """Fit each row of ``history`` and return its predictions for every day in ``effects``.

    ``trend``, ``weekly``, ``yearly`` and ``holiday`` are in demand units and sum to ``yhat``.
    ``slope_change`` is the change in the trend's daily slope on each day.
    """
    n_obs = history.shape[1]
    day = np.arange(effects.values.shape[1])
    last_knot = settings.changepoint_range * n_obs
    knots = np.linspace(0, last_knot, CHANGEPOINTS + 1).astype(int)[:, None]
    trend_basis = np.vstack([np.ones(len(day)), np.maximum(day - knots, 0) / n_obs])
    mean_abs = np.abs(history).mean(axis=1, keepdims=True)

    scaled = history / np.where(mean_abs > 0, mean_abs, 1)
    trend_coefs, effect_coefs = _posterior_mode(
        scaled, trend_basis[:, :n_obs], effects, multiplicative, settings
    )
    trend = mean_abs * _rowwise_matmul(trend_coefs, trend_basis)
    slope_changes = mean_abs * trend_coefs[:, 2:] / n_obs
    level = trend if multiplicative else mean_abs
    components = {
        n: level * _rowwise_matmul(effect_coefs * (effects.name == n), effects.values)
        for n in EFFECT_NAMES
    }
    yhat = trend + sum(components.values())
    lower_offset, upper_offset = _prediction_interval_offsets(
        history, yhat, mean_abs, slope_changes, settings.interval_width
    )
    return components | {
        "trend": trend,
        "slope_change": _rowwise_matmul(
            slope_changes, (day == knots[1:]).astype(float)
        ),
        "yhat": yhat,
        "yhat_lower": yhat - lower_offset,
        "yhat_upper": yhat + upper_offset,
    }


def _posterior_mode(
    y: np.ndarray,
    trend_basis: np.ndarray,
    effects: Effects,
    multiplicative: bool,
    settings: ModelSettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the trend coefficients (offset, slope, then slope changes) and effect coefficients.

    Each iteration approximates the Laplace prior on a slope change with the normal prior tangent
    to it at the current value, which shrinks changes the data does not support towards zero. The
    product ``trend * (1 + effects)`` starts from the additive fit and is refined by Gauss-Newton.
    In both modes the fit is ``trend * trend_gain + effects * effect_gain``, which is linear within
    an iteration.
    """
    calendar = effects.values[:, : y.shape[1]]
    n_trend = len(trend_basis)
    peak = np.abs(y).max(axis=1, keepdims=True, initial=1)
    prior_scale = settings.changepoint_prior_scale
    trend_prior = peak * [OFFSET_PRIOR, SLOPE_PRIOR, *[prior_scale] * CHANGEPOINTS]
    prior_var = np.hstack([trend_prior, np.ones_like(peak) * effects.prior]) ** 2

    def row_mean(values: np.ndarray) -> np.ndarray:
        return values.mean(axis=1, keepdims=True)

    def clip_residuals(residuals: np.ndarray) -> np.ndarray:
        limit = OUTLIER_LIMIT * row_mean(np.abs(residuals))
        return residuals.clip(-limit, limit)

    def compute_gram_matrices(
        trend_gain: np.ndarray, effect_gain: np.ndarray
    ) -> np.ndarray:
        design = np.empty((n_trend + len(calendar), y.shape[1]))
        grams = np.empty((len(trend_gain), len(design), len(design)))
        for a, b, gram in zip(trend_gain, effect_gain, grams):
            np.multiply(trend_basis, a, out=design[:n_trend])
            np.multiply(calendar, b, out=design[n_trend:])
            np.matmul(design, design.T, out=gram)
        return grams

    trend_gain = effect_gain = np.ones_like(y)
    gram = compute_gram_matrices(trend_gain[:1], effect_gain[:1]).repeat(len(y), axis=0)
    coefs = np.zeros_like(prior_var)
    trend = 0.0
    seasonal = 0.0
    target, residuals, noise_var = y, y, 0.01 * row_mean((y - row_mean(y)) ** 2)
    for step in range(NUM_ITERATIONS):
        if multiplicative and step in LINEARISATION_STEPS:
            trend_gain, effect_gain = 1 + seasonal, trend
            gram, target = (
                compute_gram_matrices(trend_gain, effect_gain),
                y + effect_gain * seasonal,
            )
            residuals = clip_residuals(y - trend * trend_gain)
        gradient = [
            _rowwise_matmul(residuals * trend_gain, trend_basis.T),
            _rowwise_matmul(residuals * effect_gain, calendar.T),
        ]
        coefs = _ridge_step(
            gram, np.maximum(noise_var, 1e-8) / prior_var, coefs, np.hstack(gradient)
        )
        trend = _rowwise_matmul(coefs[:, :n_trend], trend_basis)
        seasonal = _rowwise_matmul(coefs[:, n_trend:], calendar)
        residuals = clip_residuals(target - trend * trend_gain - seasonal * effect_gain)
        noise_var = row_mean(residuals * residuals)
        prior_var[:, 2:n_trend] = (
            prior_scale * peak * (np.abs(coefs[:, 2:n_trend]) + 1e-9)
        )
    return coefs[:, :n_trend], coefs[:, n_trend:]


def _rowwise_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` row by row, so floating-point rounding is independent per row."""
    return (rows[:, None] @ matrix)[:, 0]


def _ridge_step(
    gram: np.ndarray, penalty: np.ndarray, coefs: np.ndarray, gradient: np.ndarray
) -> np.ndarray:
    """Apply one Newton step to ``coefs``, given the log-likelihood gradient and ridge penalty."""
    hessian = gram.copy()
    diagonal = np.arange(gram.shape[1])
    hessian[:, diagonal, diagonal] += penalty
    return (
        coefs
        + np.linalg.solve(hessian, (gradient - penalty * coefs)[..., None])[..., 0]
    )


def _prediction_interval_offsets(
    history: np.ndarray,
    yhat: np.ndarray,
    mean_abs: np.ndarray,
    slope_changes: np.ndarray,
    width: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distances from ``yhat`` to the lower and upper prediction interval bounds.

    Noise is estimated from residual quantiles scaled to each day's level, since demand is skewed
    and high-volume days vary more. Over the forecast horizon, trend uncertainty is added on the
    assumption that the slope keeps changing at its historical rate.
    """
    n_obs = history.shape[1]
    scale = np.abs(yhat) + (0.5 * mean_abs + 1e-12)
    residuals = np.sort((history - yhat[:, :n_obs]) / scale[:, :n_obs])
    n_tail = max(int((n_obs + 1) * (1 - width) / 2), 1)
    low = np.minimum(residuals[:, [n_tail - 1]], 0)
    high = np.maximum(residuals[:, [-n_tail]], 0)
    horizon = np.maximum(np.arange(yhat.shape[1]) - (n_obs - 1.0), 0)
    trend_var_rate = (slope_changes * slope_changes).sum(axis=1, keepdims=True) / (
        3 * n_obs
    )
    trend_margin_sq = (
        NormalDist().inv_cdf((1 + width) / 2) ** 2 * trend_var_rate * horizon**3
    )
    return np.sqrt((low * scale) ** 2 + trend_margin_sq), np.sqrt(
        (high * scale) ** 2 + trend_margin_sq
    )
