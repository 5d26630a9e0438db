"""Gaussian kernel density estimation for integers with a small range, such as ages.

The input holds the count `n` of each `value` per group, so the cost scales with the number of
distinct values rather than the number of observations.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GRID_MARGIN_BANDWIDTHS = 2


def density_on_grid(
    counts_df: DataFrame, group_cols: Sequence[str], points: int = 100
) -> DataFrame:
    """Estimate each group's `density` at `points` evenly spaced values, using Scott's bandwidth.

    The grid extends two bandwidths past the data. Groups with one distinct value are dropped.
    """
    window = Window.partitionBy(*group_cols)
    margin = GRID_MARGIN_BANDWIDTHS * F.col("bandwidth")
    grid_start = F.col("grid_first")
    grid_end = F.col("grid_last")
    grid_idx = F.col("grid_point")
    return (
        _with_bandwidth(counts_df, group_cols, F.pow("count", -0.2))
        .withColumn("grid_first", F.min("value").over(window) - margin)
        .withColumn("grid_last", F.max("value").over(window) + margin)
        .filter(F.col("bandwidth").isNotNull())
        .withColumn("grid_point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn(
            "grid_value", grid_start + grid_idx * (grid_end - grid_start) / (points - 1)
        )
        .groupBy(*group_cols, "grid_point", "count", "bandwidth", "grid_value")
        .agg(
            F.sum(
                _kernel_contribution(F.col("grid_value"), F.col("value"), F.col("n"))
            ).alias("density")
        )
    )


def density_at_values(
    counts_df: DataFrame, group_cols: Sequence[str], factor: float
) -> DataFrame:
    """Add `density` at each observed value, using a bandwidth of `factor` standard deviations."""
    value_counts = F.collect_list(F.struct("value", "n")).over(
        Window.partitionBy(*group_cols)
    )
    density = F.aggregate(
        "scale",
        F.lit(0.0),
        lambda acc, x: acc + _kernel_contribution(F.col("value"), x["value"], x["n"]),
    )
    return (
        _with_bandwidth(counts_df, group_cols, F.lit(factor))
        .withColumn("scale", value_counts)
        .select(*counts_df.columns, density.alias("density"))
    )


def _with_bandwidth(
    counts_df: DataFrame, group_cols: Sequence[str], factor: Column
) -> DataFrame:
    """Add each group's `count` and `bandwidth`. The bandwidth is null if all values are equal."""
    window = Window.partitionBy(*group_cols)
    value = F.col("value").cast("double")
    n = F.col("n")
    count = F.col("count")
    sum_squares = F.sum(n * (value - F.col("mean")) ** 2).over(window)
    has_variance = F.count("*").over(window) > 1
    return (
        counts_df.withColumn("count", F.sum(n).over(window))
        .withColumn("mean", F.sum(n * value).over(window) / count)
        .withColumn(
            "bandwidth",
            F.when(has_variance, factor * F.sqrt(F.try_divide(sum_squares, count - 1))),
        )
    )


def _kernel_contribution(x: Column, centre: Column, n: Column) -> Column:
    """Return the contribution of `n` observations at `centre` to the density at `x`."""
    bandwidth = F.col("bandwidth")
    distance = (x.cast("double") - centre) / bandwidth
    return (
        n
        * F.exp(-0.5 * distance**2)
        / (F.col("count") * bandwidth * math.sqrt(2 * math.pi))
    )
