"""Power analysis for A/B test planning: estimate the lift each statistical test can detect."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import likes, views
from feedgauge.functions.probability import normal_p_value, student_t_p_value
from feedgauge.operators.reshape import explode_variants, with_placeholders
from feedgauge.operators.significance import ARMS, welch_statistics
from feedgauge.operators.splits import simulate_splits
from feedgauge.plans.experiments.units import AA_TEST, Experiment
from feedgauge.session import materialize
from feedgauge.sources.logs import filter_identified, read_feed

LIFTS_PCT = (0, 1, 2, 5, 10)

# A variance this small relative to the raw sum of squares is treated as floating-point error.
ROUNDING_TOLERANCE = 1e-12


def experiment_power_simulation(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AA_TEST,
    lifts_pct: Sequence[int] = LIFTS_PCT,
    iterations: int = 2000,
    alpha: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Estimate each test's power to detect a lift in likes, using users from an untreated period.

    Pools both arms of `experiment`, splits the users at random `iterations` times, and applies
    each lift to the target arm. At a lift of 0, `power` is the false positive rate.
    """
    if (
        iterations < 1
        or not lifts_pct
        or not all(0 <= lift <= 100 for lift in lifts_pct)
    ):
        raise ValueError(
            "a simulation needs iterations, and lifts from 0 to 100 percent"
        )
    cells = materialize(
        filter_identified(read_feed(spark, data_dir, experiment.period))
        .filter(F.col("exp_group").isin(experiment.control, experiment.target))
        .groupBy("user_id")
        .agg(likes(), views())
        .filter("views > 0")
        .groupBy("likes", "views")
        .count()
    )
    n_users = cells.agg(F.sum("count")).first()[0] or 0
    splits = simulate_splits(cells, sorted(set(lifts_pct)), iterations, seed)
    tests = explode_variants(
        {"test_name": name, "p_value": p} for name, p in split_p_values().items()
    )
    return (
        with_placeholders(splits, ({"lift_pct": lift} for lift in lifts_pct))
        .select("lift_pct", tests)
        .groupBy("lift_pct", "test_name")
        .agg(
            F.lit(n_users).cast("bigint").alias("users"),
            F.lit(iterations).cast("bigint").alias("iterations"),
            F.count_if(F.col("p_value") <= alpha).alias("rejections"),
        )
        .withColumn("power", F.col("rejections") / iterations)
    )


def split_p_values() -> dict[str, Column]:
    """Return each test's two-sided p-value from a split's aggregates, or null if undefined."""
    control_ctr = F.try_divide("likes_control", "views_control")

    def weighted_sums(**weights: Column | float) -> dict[str, Column]:
        return {
            arm: sum(F.col(f"{name}_{arm}") * w for name, w in weights.items())
            for arm in ARMS
        }

    square_weights = {"likes_likes": 1.0, "views_views": control_ctr**2}
    return {
        "welch_ctr": _welch_p_value(
            weighted_sums(ctr=1.0),
            weighted_sums(ctr_ctr=1.0),
            weighted_sums(ctr_ctr=1.0),
        ),
        "mann_whitney_ctr": _mann_whitney_p_value(),
        "welch_linearized": _welch_p_value(
            weighted_sums(likes=1.0, views=-control_ctr),
            weighted_sums(**square_weights, likes_views=-2 * control_ctr),
            weighted_sums(**square_weights),
        ),
    }


def _welch_p_value(
    sums: Mapping[str, Column],
    sum_squares: Mapping[str, Column],
    scales: Mapping[str, Column],
) -> Column:
    sizes = {arm: F.col(f"n_{arm}") for arm in ARMS}
    means = {arm: F.try_divide(sums[arm], sizes[arm]) for arm in ARMS}

    def variance(arm: str) -> Column:
        sum_sq_dev = sum_squares[arm] - sums[arm] * means[arm]
        clamped = F.when(
            sum_sq_dev > ROUNDING_TOLERANCE * scales[arm], sum_sq_dev
        ).otherwise(0.0)
        return F.when(sizes[arm] > 1, clamped / (sizes[arm] - 1))

    return student_t_p_value(
        *welch_statistics(sizes, means, {arm: variance(arm) for arm in ARMS})
    )


def _mann_whitney_p_value() -> Column:
    n_control = F.col("n_control")
    n_target = F.col("n_target")
    n_total = n_control + n_target
    n_pairs = n_control * n_target
    variance_factor = n_total + 1 - F.col("ties") / (n_total * (n_total - 1))
    z = (F.abs(F.col("wins") - n_pairs / 2) - 0.5) / F.sqrt(
        n_pairs * variance_factor / 12
    )
    return normal_p_value(
        F.when(F.least(n_control, n_target) > 1, F.when(variance_factor > 1, z))
    )
