"""Two-sample significance tests between a control and a target arm.

The input has `arm` and `value` columns, and one test is run per `by` group. Null values are
ignored. Undefined tests return null statistics.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.metrics import sample_variance, sum_columns
from feedgauge.functions.probability import normal_p_value, student_t_p_value
from feedgauge.operators.ranking import count_frequencies, with_value_ranks

CONTROL = "control"
TARGET = "target"
ARMS = (CONTROL, TARGET)


def in_arm(arm: str, column: str = "value") -> Column:
    """Return `column` for rows in the given arm, and null otherwise."""
    return F.when(F.col("arm") == arm, F.col(column))


def welch_test(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run Welch's unequal-variance t-test (1947) on control minus target.

    Returns `n`, `mean` and `var` for each arm, then `t`, `df` and the two-sided `p_value`. The
    test is undefined if an arm has fewer than two values or both arms have zero variance.
    """
    agg_fns = {"n": F.count, "mean": F.avg, "var": sample_variance}
    group_stats = samples.groupBy(*by).agg(
        *(
            fn(in_arm(arm)).alias(f"{name}_{arm}")
            for name, fn in agg_fns.items()
            for arm in ARMS
        )
    )
    t, dof = welch_statistics(
        *({arm: F.col(f"{name}_{arm}") for arm in ARMS} for name in agg_fns)
    )
    results = group_stats.withColumns({"t": t, "df": dof})
    return results.withColumn("p_value", student_t_p_value(F.col("t"), F.col("df")))


def welch_statistics(
    sizes: Mapping[str, Column],
    means: Mapping[str, Column],
    variances: Mapping[str, Column],
) -> tuple[Column, Column]:
    """Compute Welch's t-statistic and degrees of freedom from per-arm summary statistics."""
    var_of_mean = {arm: F.try_divide(variances[arm], sizes[arm]) for arm in ARMS}
    var_of_diff = var_of_mean[CONTROL] + var_of_mean[TARGET]
    dof_denominator = sum(
        F.try_divide(var_of_mean[arm] ** 2, sizes[arm] - 1) for arm in ARMS
    )
    t = F.try_divide(means[CONTROL] - means[TARGET], F.sqrt(var_of_diff))
    return t, F.try_divide(var_of_diff**2, dof_denominator)


def mann_whitney_test(samples: DataFrame, by: Sequence[str]) -> DataFrame:
    """Run the asymptotic Mann-Whitney U test (1947) with tie and continuity corrections.

    Returns `n_control`, `n_target`, the control arm's `u`, `z` and the two-sided `p_value` for
    each group with values. The test is undefined if an arm is empty or all values are equal.
    """
    counts = count_frequencies(
        samples.filter(F.col("arm").isin(*ARMS)),
        by,
        *(F.count(in_arm(arm)).alias(f"n_{arm}") for arm in ARMS),
    )
    tie_count = F.col("n").cast("double")
    # Centre the ranks on their mean to avoid precision loss when summing over large arms. Their
    # sum of squares gives the tie-corrected variance.
    centred_rank = F.col("below") + (tie_count - F.col("total")) / 2
    group_stats = (
        with_value_ranks(counts, by)
        .groupBy(*by)
        .agg(
            *sum_columns("n_control", "n_target"),
            F.sum(F.col("n_control") * centred_rank).alias("excess"),
            F.sum(tie_count * centred_rank**2).alias("rank_squares"),
        )
    )
    n_pairs = F.col("n_control").cast("double") * F.col("n_target")
    n_total = (F.col("n_control") + F.col("n_target")).cast("double")
    u_stddev = F.sqrt(
        F.try_divide(n_pairs * F.col("rank_squares"), n_total * (n_total - 1))
    )
    return group_stats.select(
        *by,
        "n_control",
        "n_target",
        F.when(u_stddev > 0, n_pairs / 2 + F.col("excess")).alias("u"),
        F.try_divide(F.abs("excess") - 0.5, u_stddev).alias("z"),
    ).withColumn("p_value", normal_p_value(F.col("z")))
