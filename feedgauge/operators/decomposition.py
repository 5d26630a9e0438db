"""Seasonal-trend decomposition by loess (Cleveland, Cleveland, McRae and Terpenning, 1990)."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from feedgauge.operators.partitioning import repartition_across_cores

INNER_PASSES = 2
ROBUST_PASSES = 15
SEASONAL_WINDOW = 7

# STL treats a scaled distance within this tolerance of 0 or 1 as exactly 0 or 1.
NEGLIGIBLE_FRACTION = 0.001


def decompose(
    series_df: DataFrame,
    group_cols: Sequence[str],
    period: int,
    seasonal_window: int = SEASONAL_WINDOW,
    robust_passes: int = ROBUST_PASSES,
) -> DataFrame:
    """Decompose `value` into additive `trend`, `seasonal` and `remainder` columns.

    Each series must be gap-free and aggregated to one value per step. Series are fitted in
    parallel. The robust passes keep campaigns and outages in the remainder so that they do not
    distort the trend and seasonal components.
    """
    if period < 2 or seasonal_window < 3 or seasonal_window % 2 == 0:
        raise ValueError(
            "the period must be at least 2, the seasonal window odd and at least 3"
        )

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("step")
        values = pdf["value"].to_numpy(float)
        trend, seasonal = _fit_stl(values, period, seasonal_window, robust_passes)
        return pdf.assign(
            trend=trend, seasonal=seasonal, remainder=values - trend - seasonal
        )

    input_df = series_df.select(*group_cols, "step", "value")
    schema = (
        f"{input_df.schema.toDDL()}, trend double, seasonal double, remainder double"
    )
    return (
        repartition_across_cores(input_df, group_cols)
        .groupBy(*group_cols)
        .applyInPandas(fit_group, schema)
    )


class _Loess:
    """Local linear smoother over `size` positions, extrapolated by `margin` on each side."""

    def __init__(self, size: int, window: int, margin: int = 0) -> None:
        span = min(window, size)
        targets = np.arange(-margin, size + margin)
        self.margin = margin
        self.neighbours = (
            np.clip(targets - window // 2, 0, size - span) + np.arange(span)[:, None]
        )
        self.offsets = self.neighbours - targets
        radius = np.abs(self.offsets).max(axis=0) + (window - span) // 2
        self.closeness = _kernel_weight(np.abs(self.offsets) / radius, power=3)

    def __call__(self, values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        local_weights = self.closeness * weights[self.neighbours]
        total_weight = local_weights.sum(axis=0)
        has_weight = total_weight > 0
        local_weights /= np.where(has_weight, total_weight, 1)
        mean_offset = (local_weights * self.offsets).sum(axis=0)
        centred_offsets = self.offsets - mean_offset
        variance = (local_weights * centred_offsets * centred_offsets).sum(axis=0)
        # Fall back to a weighted mean when the offset variance is too small to estimate a slope.
        slope_factor = mean_offset / np.where(
            np.sqrt(variance) > NEGLIGIBLE_FRACTION * (len(values) - 1),
            variance,
            np.inf,
        )
        fitted = (
            local_weights
            * (1 - slope_factor * centred_offsets)
            * values[self.neighbours]
        ).sum(axis=0)
        if has_weight.all():
            return fitted

        # Where all neighbours have zero weight, use the input value, or edge padding in a margin.
        inner = slice(self.margin, self.margin + len(values))
        fallback = np.pad(
            np.where(has_weight[inner], fitted[inner], values), self.margin, "edge"
        )
        return np.where(has_weight, fitted, fallback)


def _fit_stl(
    values: np.ndarray, period: int, seasonal_window: int, robust_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    size = len(values)
    if size < 2 * period:
        raise ValueError(
            f"a series needs two full periods of {period}, not {size} values"
        )
    trend_smoother = _Loess(size, _next_odd(1.5 * period / (1 - 1.5 / seasonal_window)))
    low_pass_smoother = _Loess(size, _next_odd(period + 1))
    lengths = (size // period, size // period + 1)
    subseries_smoothers = {
        length: _Loess(length, seasonal_window, margin=1) for length in lengths
    }

    uniform_weights = np.ones(size)
    trend = np.zeros(size)
    seasonal = np.zeros(size)
    weights = uniform_weights
    for _ in range(1 + robust_passes):
        for _ in range(INNER_PASSES):
            detrended = values - trend
            cycles = np.empty(size + 2 * period)
            for phase in (slice(start, None, period) for start in range(period)):
                cycles[phase] = subseries_smoothers[len(weights[phase])](
                    detrended[phase], weights[phase]
                )
            low_pass = low_pass_smoother(
                _moving_averages(cycles, (period, period, 3)), uniform_weights
            )
            seasonal = cycles[period:-period] - low_pass
            trend = trend_smoother(values - seasonal, weights)
        abs_residuals = np.abs(values - trend - seasonal)
        scale = 6 * np.median(abs_residuals)
        weights = (
            _kernel_weight(abs_residuals / scale, power=2)
            if scale > 0
            else uniform_weights
        )
    return trend, seasonal


def _moving_averages(values: np.ndarray, widths: Sequence[int]) -> np.ndarray:
    for width in widths:
        values = np.convolve(values, np.ones(width), "valid") / width
    return values


def _kernel_weight(distance: np.ndarray, power: int) -> np.ndarray:
    """Return the bisquare (power 2) or tricube (power 3) weight of a scaled distance."""
    weights = (1 - np.minimum(distance, 1) ** power) ** power
    return np.where(
        distance <= NEGLIGIBLE_FRACTION,
        1.0,
        np.where(distance <= 1 - NEGLIGIBLE_FRACTION, weights, 0.0),
    )


def _next_odd(number: float) -> int:
    return math.ceil(number) | 1
