"""Tail probabilities of test statistics.

Spark SQL has no special functions, so these call Apache Commons Math, which ships with Spark.
Tails are computed directly because `1 - cdf` would round values such as 1e-20 to 0.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def student_t_p_value(t: Column, dof: Column) -> Column:
    """Return the two-sided p-value of Student's `t` with `dof` degrees of freedom."""
    p_value = _call_special_function(
        "Beta", "regularizedBeta", dof / (dof + t * t), dof / 2, F.lit(0.5)
    )
    return F.when(t.isNotNull() & dof.isNotNull(), p_value)


def normal_p_value(z: Column) -> Column:
    """Return twice the standard normal upper-tail probability of `z`, capped at 1."""
    return F.when(
        z.isNotNull(),
        F.least(_call_special_function("Erf", "erfc", z / math.sqrt(2)), F.lit(1.0)),
    )


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    java_class = F.lit(f"org.apache.commons.math3.special.{class_name}")
    double_args = [arg.cast("double") for arg in args]
    return F.java_method(java_class, F.lit(method), *double_args).cast("double")
