"""Engagement metrics for the past month's active users, with distributions and segment breakdowns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr_pct, distinct_sketch, likes, views
from feedgauge.functions.segments import MAIN_COUNTRY, in_country
from feedgauge.functions.times import utc_day
from feedgauge.operators.distributions import (
    QUARTILES,
    describe,
    five_number_summary,
    histogram,
)
from feedgauge.operators.ranking import count_frequencies
from feedgauge.operators.reshape import unpivot_metrics, unpivot_segments
from feedgauge.plans.profiling.audience import read_recent_feed
from feedgauge.sources.logs import filter_identified, read_feed
from feedgauge.timeline import ALL_DAYS, TODAY, Period

PROFILE_COLUMNS = ("user_id", "age", "country", "os", "gender", "source")

# The relative rank error of `percentile_approx` is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def user_engagement(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    main_country: str = MAIN_COUNTRY,
) -> DataFrame:
    """Aggregate views, likes, distinct posts and CTR per recent user and attribute combination."""
    return (
        read_recent_feed(spark, data_dir, today)
        .groupBy(*PROFILE_COLUMNS)
        .agg(
            _country_group(main_country).alias("country_group"),
            views(),
            likes(),
            F.count_distinct("post_id").alias("unique_posts"),
        )
        .withColumn("ctr_pct", ctr_pct())
    )


def user_engagement_histograms(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, bins: int | None = 20
) -> DataFrame:
    """Compute histograms of views and distinct posts per recent user."""
    unpivoted = unpivot_metrics(
        user_engagement(spark, data_dir, today=today), ["views", "unique_posts"]
    )
    frequencies = count_frequencies(unpivoted, ["metric"])
    return histogram(frequencies, ["metric"], bins).withColumnRenamed("n", "users")


def engagement_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    main_country: str = MAIN_COUNTRY,
) -> DataFrame:
    """Compute box-plot statistics of views and CTR per user, by country, gender, OS and source."""
    metrics = ["views", "ctr_pct"]
    segment_cols = ["dimension", "dimension_value"]
    users = user_engagement(spark, data_dir, today=today, main_country=main_country)
    users = users.withColumn("country", F.col("country_group"))
    segments = unpivot_segments(
        users, ["gender", "os", "source", "country"], keep=metrics
    )
    group_cols = [*segment_cols, "metric"]
    frequencies = count_frequencies(
        unpivot_metrics(segments, metrics, keep=segment_cols), group_cols
    )
    return describe(frequencies, group_cols).select(
        *group_cols,
        F.col("count").alias("users"),
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "outliers",
    )


def ctr_by_age(spark: SparkSession, data_dir: str, *, today: date = TODAY) -> DataFrame:
    """Compute a five-number summary of user CTR by age, for users from ads and for all others."""
    user_ctr = (
        user_engagement(spark, data_dir, today=today)
        .dropna(subset="age")
        .withColumns(
            {"is_ads": F.col("source").eqNullSafe("ads"), "value": F.col("ctr_pct")}
        )
    )
    group_cols = ["is_ads", "age"]
    return five_number_summary(
        count_frequencies(user_ctr, group_cols), group_cols
    ).withColumnsRenamed(
        {"count": "users", "min_value": "min_ctr_pct", "max_value": "max_ctr_pct"}
    )


def engagement_quantiles_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    levels: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate percentiles of views, likes and CTR per user with mergeable sketches to avoid a sort."""
    users = user_engagement(spark, data_dir, today=today)
    estimates = F.percentile_approx(
        "value", [level / 100 for level in levels], QUANTILE_ACCURACY
    )
    return (
        unpivot_metrics(users, ["views", "likes", "ctr_pct"])
        .groupBy("metric")
        .agg(F.count("*").alias("users"), estimates.alias("estimate"))
        .withColumn("percentile", F.lit(list(levels)))
        .select("metric", "users", F.inline(F.arrays_zip("percentile", "estimate")))
        .select("metric", "percentile", "users", "estimate")
    )


def user_day_posts_approx(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Aggregate likes, views and an approximate distinct post count per user and day.

    The estimate needs one shuffle of small HyperLogLog sketches; an exact count needs two shuffles.
    """
    approx_post_count = F.hll_sketch_estimate(distinct_sketch("post_id"))
    return (
        filter_identified(read_feed(spark, data_dir, period))
        .groupBy("user_id", utc_day().alias("day"))
        .agg(likes(), views(), approx_post_count.alias("unique_posts"))
        .select("day", "user_id", "likes", "views", "unique_posts")
    )


def _country_group(main_country: str) -> Column:
    return F.when(in_country(main_country), main_country).otherwise(
        f"non-{main_country}"
    )
