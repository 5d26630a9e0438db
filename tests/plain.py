"""Naive reference implementations used to validate the iterative algorithms."""

import math

import numpy as np


def reference_mixture(user_counts, iterations):
    """Fit a two-component Poisson mixture by expectation-maximisation, one user at a time."""
    weights, rates = [0.5, 0.5], [0.1, 0.3]
    for _ in range(iterations):
        totals = np.zeros((2, 3))
        for likes, views in user_counts:
            log_scores = [
                math.log(w) + likes * math.log(r) - views * r
                for w, r in zip(weights, rates)
            ]
            odds = np.exp(np.array(log_scores) - max(log_scores))
            totals += np.outer(odds / odds.sum(), [1, likes, views])
        weights, rates = totals[:, 0] / len(user_counts), totals[:, 1] / totals[:, 2]
    return {"low": (weights[0], rates[0]), "high": (weights[1], rates[1])}


def kernel_weight(distance, power):
    if distance > 0.999:
        return 0.0
    return 1.0 if distance <= 0.001 else (1 - distance**power) ** power


def reference_loess(values, robustness, window, x):
    """Return the locally weighted linear fit at `x`, or None if all weights are zero."""
    size = len(values)
    nearest = sorted(range(size), key=lambda position: abs(position - x))[:window]
    radius = abs(nearest[-1] - x) + max(0, window - size) // 2
    weights = np.array(
        [kernel_weight(abs(p - x) / radius, 3) * robustness[p] for p in nearest]
    )
    if not weights.any():
        return None
    if np.cov(nearest, aweights=weights, ddof=0) ** 0.5 <= 0.001 * (size - 1):
        return np.average(values[nearest], weights=weights)
    return np.polyval(np.polyfit(nearest, values[nearest], 1, w=weights**0.5), x)


def plain_smooth(values, robustness, window, extend=False):
    fits = [reference_loess(values, robustness, window, x) for x in range(len(values))]
    fits = [value if fit is None else fit for value, fit in zip(values, fits)]
    if extend:
        first, last = (
            reference_loess(values, robustness, window, x) for x in (-1, len(values))
        )
        fits = [
            fits[0] if first is None else first,
            *fits,
            fits[-1] if last is None else last,
        ]
    return np.array(fits)


def reference_stl(values, period, trend_window, low_pass_window, robust_passes):
    """Compute the trend and seasonal components point by point, following the STL paper."""
    size = len(values)
    trend, robustness = np.zeros(size), np.ones(size)
    for _ in range(robust_passes + 1):
        for _ in range(2):
            cycles = np.zeros(size + 2 * period)
            for k in range(period):
                detrended = (values - trend)[k::period]
                cycles[k::period] = plain_smooth(
                    detrended, robustness[k::period], 7, extend=True
                )
            low_pass = cycles
            for width in (period, period, 3):
                low_pass = np.array(
                    [
                        low_pass[k : k + width].mean()
                        for k in range(len(low_pass) - width + 1)
                    ]
                )
            seasonal = cycles[period:-period] - plain_smooth(
                low_pass, np.ones(size), low_pass_window
            )
            trend = plain_smooth(values - seasonal, robustness, trend_window)
        abs_residuals = np.abs(values - trend - seasonal)
        robustness = np.array(
            [
                kernel_weight(r / (6 * np.median(abs_residuals)), 2)
                for r in abs_residuals
            ]
        )
    return trend, seasonal
