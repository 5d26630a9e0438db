"""Count and ratio metrics shared by all jobs.

A ratio is null where its denominator is zero. `ctr` is always a fraction and `ctr_pct` always
a percentage.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8%. Small sets stay sparse and are counted exactly.
SKETCH_PRECISION = 14


def likes() -> Column:
    """Count the rows whose action is exactly `like`."""
    return F.count_if(F.col("action") == "like").alias("likes")


def views() -> Column:
    """Count the rows whose action is exactly `view`."""
    return F.count_if(F.col("action") == "view").alias("views")


def sum_columns(*columns: str) -> list[Column]:
    """Sum each column, keeping its name. Empty or all-null input sums to 0."""
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns]


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return `100 * numerator / denominator`."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator * 100.0, denominator)


def ctr() -> Column:
    """Return the click-through rate: the `likes` column divided by the `views` column."""
    return F.try_divide("likes", "views")


def ctr_pct() -> Column:
    """Return the click-through rate as a percentage."""
    return percent("likes", "views")


def distinct_sketch(column: str) -> Column:
    """Aggregate the distinct non-null values into a mergeable HyperLogLog sketch."""
    return F.hll_sketch_agg(column, SKETCH_PRECISION)


def sample_variance(value: Column) -> Column:
    """Return the sample variance: exactly 0 for constant input, null for fewer than two values.

    Merging partial variances can leave a small floating-point error for constant input, which
    would produce a huge test statistic where it should be undefined.
    """
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return F.when(is_constant, 0.0).otherwise(F.var_samp(value))
