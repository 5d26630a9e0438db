"""Experiment units and the CTR samples derived from them.

A unit is a (user, arm) pair with its like and view counts. A user who switched arms counts as a
separate unit in each.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.hashing import hash_bucket
from feedgauge.functions.metrics import (
    ctr,
    likes,
    percent,
    sample_variance,
    sum_columns,
    views,
)
from feedgauge.functions.times import utc_day
from feedgauge.operators.distributions import describe, five_number_summary
from feedgauge.operators.ranking import count_frequencies
from feedgauge.operators.reshape import unpivot_metrics, explode_variants, union_by_name
from feedgauge.operators.significance import CONTROL, TARGET
from feedgauge.session import materialize
from feedgauge.sources.logs import filter_identified, read_feed
from feedgauge.timeline import AA_WEEK, AB_WEEK, Period

# Prior weight for CTR smoothing: the number of pseudo-views added at the arm's pooled CTR.
SMOOTHING_VIEWS = 5
NUM_BUCKETS = 50
SAMPLES = ("user", "smoothed", "bucket")


@dataclass(frozen=True)
class Experiment:
    """An experiment's period and its control and target `exp_group` values."""

    period: Period
    control: int
    target: int

    def __post_init__(self) -> None:
        if self.control == self.target:
            raise ValueError(f"control and target are both group {self.control}")

    def __str__(self) -> str:
        return f"{self.control}:{self.target}@{self.period}"


AA_TEST = Experiment(AA_WEEK, control=1, target=2)
AB_TEST = Experiment(AB_WEEK, control=1, target=2)


def aggregate_units(
    feed: DataFrame, groups: Sequence[int], *attributes: str
) -> DataFrame:
    """Aggregate likes, views and `ctr` by user, `exp_group` and `attributes`."""
    return (
        filter_identified(feed)
        .filter(F.col("exp_group").isin(*groups))
        .groupBy("user_id", "exp_group", *attributes)
        .agg(likes(), views())
        .withColumn("ctr", ctr())
    )


def read_units(
    spark: SparkSession, data_dir: str, experiment: Experiment, *attributes: str
) -> DataFrame:
    """Return the output of `aggregate_units` for the experiment, labelled by `arm`."""
    feed = read_feed(spark, data_dir, experiment.period)
    units = aggregate_units(feed, [experiment.control, experiment.target], *attributes)
    arm = F.when(F.col("exp_group") == experiment.control, CONTROL).otherwise(TARGET)
    return units.select(
        "user_id", arm.alias("arm"), *attributes, "likes", "views", "ctr"
    )


def with_smoothed_ctr(
    units: DataFrame, prior_views: float = SMOOTHING_VIEWS
) -> DataFrame:
    """Add `ctr_smoothed`, shrinking the CTR of users with few views to their arm's pooled CTR."""
    pooled_ctr = (
        units.groupBy("arm")
        .agg(*sum_columns("likes", "views"))
        .select("arm", ctr().alias("pooled"))
    )
    smoothed_ctr = F.try_divide(
        F.col("likes") + prior_views * F.col("pooled"), F.col("views") + prior_views
    )
    # Safe to broadcast: one row for each of the two arms.
    joined = units.join(F.broadcast(pooled_ctr), "arm")
    return joined.select(*units.columns, smoothed_ctr.alias("ctr_smoothed"))


def aggregate_buckets(units: DataFrame, buckets: int = NUM_BUCKETS) -> DataFrame:
    """Hash each arm's units into buckets and compute totals and pooled CTR per bucket."""
    return (
        units.groupBy("arm", hash_bucket("user_id", buckets).alias("bucket"))
        .agg(F.count("*").alias("users"), *sum_columns("likes", "views"))
        .withColumn("bucket_ctr", ctr())
    )


def ctr_samples(units: DataFrame) -> DataFrame:
    """Return raw, smoothed and bucket CTR in long format: `sample`, `arm` and `value`."""
    user_sample_cols = explode_variants(
        [
            {"sample": "user", "value": F.col("ctr")},
            {"sample": "smoothed", "value": F.col("ctr_smoothed")},
        ]
    )
    bucket_sample_cols = F.lit("bucket").alias("sample"), F.col("bucket_ctr").alias(
        "value"
    )
    return union_by_name(
        [
            with_smoothed_ctr(units).select("arm", user_sample_cols),
            aggregate_buckets(units).select("arm", *bucket_sample_cols),
        ]
    )


def experiment_user_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    prior_views: float = SMOOTHING_VIEWS,
) -> DataFrame:
    """Return likes, views, CTR and smoothed CTR per user for both arms of an experiment."""
    return with_smoothed_ctr(
        materialize(read_units(spark, data_dir, experiment)), prior_views
    )


def bucket_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return pooled CTR per user hash bucket, an approximately normal sample of each arm's CTR."""
    return aggregate_buckets(read_units(spark, data_dir, experiment), buckets)


def arm_summary(
    spark: SparkSession, data_dir: str, *, experiment: Experiment = AB_TEST
) -> DataFrame:
    """Summarize each arm's size, totals, pooled CTR and exact medians of per-user metrics."""
    units = materialize(read_units(spark, data_dir, experiment).drop("user_id"))
    metrics = ["likes", "views", "ctr"]
    group_keys = ["arm", "metric"]
    medians = (
        five_number_summary(
            count_frequencies(
                unpivot_metrics(units, metrics, keep=["arm"]), group_keys
            ),
            group_keys,
        )
        .groupBy("arm")
        .agg(
            *(
                F.max(F.when(F.col("metric") == name, F.col("median"))).alias(
                    f"median_{name}"
                )
                for name in metrics
            )
        )
    )
    totals = units.groupBy("arm").agg(
        F.count("*").alias("users"),
        *sum_columns("likes", "views"),
        F.avg("ctr").alias("mean_ctr"),
        F.sqrt(sample_variance(F.col("ctr"))).alias("stddev_ctr"),
    )
    return totals.join(medians, "arm").select(
        "arm",
        "users",
        percent("users", units.agg(F.count("*")).scalar()).alias("share_pct"),
        "likes",
        "views",
        ctr().alias("pooled_ctr"),
        "median_likes",
        "median_views",
        "mean_ctr",
        "stddev_ctr",
        "median_ctr",
    )


def experiment_unit_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    untreated: Period = AA_WEEK,
) -> DataFrame:
    """Summarize per-user likes, views and CTR by group, before (`aa`) and during (`ab`) a test.

    A maximum far above the third quartile indicates a bot account. An additional arm, such as
    `1+2`, pools the experiment's two groups. The two periods must not overlap.
    """
    if set(untreated.days()) & set(experiment.period.days()):
        raise ValueError(f"{untreated} overlaps the experiment")
    period = F.when(utc_day().between(untreated.first, untreated.last), "aa").otherwise(
        "ab"
    )
    exp_group = F.col("exp_group")
    compared_groups = (experiment.control, experiment.target)
    pooled_arm = F.when(
        exp_group.isin(*compared_groups), "+".join(map(str, compared_groups))
    )
    metrics = {"likes": F.col("likes"), "views": F.col("views"), "ctr": ctr()}
    group_keys = ["period", "arm", "metric"]
    value_counts = materialize(
        filter_identified(read_feed(spark, data_dir, untreated, experiment.period))
        .filter(exp_group.isNotNull())
        .groupBy(period.alias("period"), exp_group, "user_id")
        .agg(likes(), views())
        .withColumn(
            "arm",
            F.explode(F.array_compact(F.array(exp_group.cast("string"), pooled_arm))),
        )
        .select(
            "*",
            explode_variants(
                {"metric": name, "value": col.cast("double")}
                for name, col in metrics.items()
            ),
        )
        .groupBy(*group_keys, "value")
        .agg(F.count("*").alias("n"))
    )
    stat_cols = ["mean", "stddev", "min_value", "q1", "median", "q3", "max_value"]
    return (
        value_counts.select(group_keys)
        .distinct()
        .join(
            describe(value_counts.dropna(subset="value"), group_keys),
            group_keys,
            "left",
        )
        .select(*group_keys, F.zeroifnull("count").alias("units"), *stat_cols)
    )
