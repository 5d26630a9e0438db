"""Linearized likes (Budylin et al., 2018): `likes - control_ctr * views`.

Linearization converts pooled CTR into a per-user metric whose mean moves in the same direction.
A t-test on this metric is valid and more sensitive than one on user CTR.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr, sum_columns
from feedgauge.operators.reshape import create_literal_df, with_placeholders
from feedgauge.operators.significance import ARMS, welch_test
from feedgauge.plans.experiments.units import aggregate_units
from feedgauge.session import materialize
from feedgauge.sources.logs import read_feed
from feedgauge.timeline import AB_WEEK, Period

# The (control, target) groups of the experiments that ran concurrently.
GROUP_PAIRS = ((0, 3), (1, 2))
METRICS = ("ctr", "linearized_likes")


def linearized(likes_col: str = "likes", views_col: str = "views") -> Column:
    """Return observed likes minus the likes expected at the row's `control_ctr`."""
    return F.col(likes_col) - F.col("control_ctr") * F.col(views_col)


def linearize(feed: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Return one row per group pair and unit, with `control_ctr` and `linearized_likes`."""
    units = materialize(
        aggregate_units(feed, sorted({group for pair in pairs for group in pair}))
    )
    pooled_ctrs = (
        units.groupBy(F.col("exp_group").alias("control_group"))
        .agg(*sum_columns("likes", "views"))
        .select("control_group", ctr().alias("control_ctr"))
    )
    arm_lookup = create_literal_df(
        feed.sparkSession,
        (
            {
                "control_group": pair[0],
                "target_group": pair[1],
                "arm": arm,
                "exp_group": group,
            }
            for pair in sorted(set(map(tuple, pairs)))
            for arm, group in zip(ARMS, pair)
        ),
    )
    # Both tables have at most two rows per pair, so they are safe to broadcast.
    baselines = F.broadcast(
        arm_lookup.join(F.broadcast(pooled_ctrs), "control_group", "left")
    )
    return units.join(baselines, "exp_group").withColumn(
        "linearized_likes", linearized()
    )


def linearized_likes(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    pairs: Sequence[tuple[int, int]] = GROUP_PAIRS,
) -> DataFrame:
    """Compute each user's linearized likes, using their control group's CTR as the baseline."""
    return linearize(read_feed(spark, data_dir, period), pairs).select(
        "user_id", "exp_group", "likes", "views", "control_ctr", "linearized_likes"
    )


def linearized_likes_test(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AB_WEEK,
    pairs: Sequence[tuple[int, int]] = GROUP_PAIRS,
) -> DataFrame:
    """Run t-tests on user CTR and linearized likes for each pair to compare their sensitivity."""
    test_keys = ["control_group", "target_group", "metric"]
    samples = linearize(read_feed(spark, data_dir, period), pairs).unpivot(
        ["control_group", "target_group", "arm"], list(METRICS), "metric", "value"
    )
    placeholders = (
        dict(zip(test_keys, (*pair, metric))) for pair in pairs for metric in METRICS
    )
    return welch_test(with_placeholders(samples, placeholders), test_keys).select(
        *test_keys, "n_control", "n_target", "t", "df", "p_value"
    )
