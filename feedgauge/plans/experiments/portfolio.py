"""Analyze all registered experiments in a single scan of the feed log.

Running experiments include data through yesterday. Experiments with no data still produce a row.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import likes, percent, views
from feedgauge.functions.probability import normal_p_value
from feedgauge.functions.times import utc_day
from feedgauge.operators.partitioning import broadcast_if_small
from feedgauge.operators.reshape import explode_variants, union_by_name
from feedgauge.operators.significance import ARMS, in_arm, welch_test
from feedgauge.plans.experiments.linearization import linearized
from feedgauge.session import materialize
from feedgauge.sources.logs import filter_identified, read_feed, read_table
from feedgauge.timeline import DAY, TODAY, Period

# Much stricter than the alpha for effect tests, because every experiment is checked daily.
SAMPLE_RATIO_ALPHA = 0.001


def experiment_registry_readout(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return each experiment's pooled CTR per arm and a t-test on linearized likes.

    `users_in_both` counts users seen in both arms, which indicates cross-arm contamination.
    """
    users, n_experiments = _read_participants(spark, data_dir, today)
    users = materialize(users)
    totals = users.groupBy("experiment_id").agg(
        *(F.count(f"{arm}_views").alias(f"{arm}_units") for arm in ARMS),
        F.count_if("in_both").alias("users_in_both"),
        F.try_divide(F.sum("control_likes"), F.sum("control_views")).alias(
            "control_ctr"
        ),
        F.try_divide(F.sum("target_likes"), F.sum("target_views")).alias("target_ctr"),
    )
    arm_values = explode_variants(
        {"arm": arm, "value": linearized(f"{arm}_likes", f"{arm}_views")}
        for arm in ARMS
    )
    samples = users.join(broadcast_if_small(totals, n_experiments), "experiment_id")
    return welch_test(
        samples.select(*totals.columns, arm_values), totals.columns
    ).select(
        "experiment_id",
        *(F.col(f"{arm}_units").alias(f"n_{arm}") for arm in ARMS),
        "users_in_both",
        "control_ctr",
        "target_ctr",
        "t",
        "df",
        "p_value",
    )


def experiment_sample_ratio(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    alpha: float = SAMPLE_RATIO_ALPHA,
) -> DataFrame:
    """Test each experiment for sample ratio mismatch (SRM) against a 50/50 split.

    A `mismatch` suggests missing or misassigned users, which invalidates the experiment's result.
    Users seen in both arms do not affect the imbalance, so the test statistic excludes them.
    """
    users, _ = _read_participants(spark, data_dir, today)
    n_control = F.col("n_control")
    n_target = F.col("n_target")
    n_single_arm = n_control + n_target - 2 * F.col("users_in_both")
    return (
        users.groupBy("experiment_id")
        .agg(
            *(F.count(f"{arm}_views").alias(f"n_{arm}") for arm in ARMS),
            F.count_if("in_both").alias("users_in_both"),
        )
        .withColumn("control_pct", percent(n_control, n_control + n_target))
        .withColumn("z", F.try_divide(n_control - n_target, F.sqrt(n_single_arm)))
        .withColumn("p_value", normal_p_value(F.abs("z")))
        .withColumn("mismatch", F.col("p_value") <= alpha)
    )


def _read_participants(
    spark: SparkSession, data_dir: str, today: date
) -> tuple[DataFrame, int]:
    """Return a DataFrame with one row per experiment and user, and the number of experiments.

    Each user row holds their likes and views per arm, null for an arm they were not in. The
    DataFrame also includes one placeholder row per experiment.
    """
    registry = read_table(spark, data_dir, "experiments")
    yesterday = today - DAY
    min_start_day = F.least(F.min("start_day"), F.lit(yesterday))
    n_experiments, first_day = registry.agg(F.count("*"), min_start_day).first()
    arms = registry.select(
        "experiment_id",
        "start_day",
        F.coalesce("end_day", F.lit(yesterday)).alias("end_day"),
        explode_variants(
            {"arm": arm, "exp_group": F.col(f"{arm}_group")} for arm in ARMS
        ),
    )
    agg_exprs = (
        F.sum(in_arm(arm, metric)).alias(f"{arm}_{metric}")
        for arm in ARMS
        for metric in ("likes", "views")
    )
    users = (
        filter_identified(read_feed(spark, data_dir, Period(first_day, yesterday)))
        .groupBy("user_id", "exp_group", utc_day().alias("day"))
        .agg(likes(), views())
        .join(broadcast_if_small(arms, len(ARMS) * n_experiments), "exp_group")
        .filter(F.col("day").between(F.col("start_day"), F.col("end_day")))
        .groupBy("experiment_id", "user_id")
        .agg(*agg_exprs)
        .withColumn(
            "in_both", F.isnotnull("control_views") & F.isnotnull("target_views")
        )
        .drop("user_id")
    )
    return union_by_name([users, registry.select("experiment_id")]), n_experiments
