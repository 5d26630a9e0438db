"""Post performance metrics: views, likes, CTR and lifetime over the full feed log."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr_pct, likes, views
from feedgauge.operators.distributions import (
    QUARTILES,
    correlations,
    describe,
    histogram,
    pair_histograms,
    percentiles,
    quantile_label,
    standard_score,
)
from feedgauge.operators.ranking import count_frequencies
from feedgauge.operators.reshape import (
    as_lookup_map,
    unpivot_metrics,
    create_literal_df,
)
from feedgauge.session import materialize
from feedgauge.sources.logs import read_feed
from feedgauge.timeline import DAY

METRICS = ("post_life_days", "views", "likes", "ctr_pct")
COUNTERS = ("views", "likes")
BINS = 20


def post_metrics(feed: DataFrame) -> DataFrame:
    """Aggregate metrics per post. Lifetime spans a post's first to last action of any type."""
    lifetime_seconds = (
        F.unix_micros(F.max("time")) - F.unix_micros(F.min("time"))
    ) / 1e6
    return (
        feed.filter(F.col("post_id").isNotNull())
        .groupBy("post_id")
        .agg(
            views(),
            likes(),
            (lifetime_seconds / DAY.total_seconds()).alias("post_life_days"),
        )
        .select("post_id", *COUNTERS, ctr_pct().alias("ctr_pct"), "post_life_days")
    )


def post_interaction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return views, likes, CTR and lifetime per post, in descending order of views, then likes."""
    posts = post_metrics(read_feed(spark, data_dir))
    # `post_id` breaks ties and avoids partition skew from the many posts with equal counts.
    return posts.orderBy(F.desc("views"), F.desc("likes"), "post_id")


def post_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of each post metric."""
    stats = describe(
        _metric_frequencies(_read_posts(spark, data_dir), METRICS), ["metric"]
    )
    return (
        create_literal_df(spark, ({"metric": name} for name in METRICS))
        .join(stats, "metric", "left")
        .withColumn("posts", F.zeroifnull("count"))
        .select(
            "metric", "posts", "mean", "stddev", "min_value", *QUARTILES, "max_value"
        )
    )


def post_metric_histograms(
    spark: SparkSession, data_dir: str, *, bins: int | None = BINS
) -> DataFrame:
    """Compute a histogram of each post metric. With `bins=None`, the bin count is chosen per metric."""
    frequencies = _metric_frequencies(_read_posts(spark, data_dir), METRICS)
    return histogram(frequencies, ["metric"], bins).withColumnRenamed("n", "posts")


def post_standard_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each post's z-scores for views and likes, and its zero-based views quartile."""
    posts = materialize(_read_posts(spark, data_dir).select("post_id", *COUNTERS))
    quartile_edges = [F.col("figures")["views"][name] for name in QUARTILES]
    return posts.withColumn(
        "figures", _metric_stats_lookup(_metric_frequencies(posts, COUNTERS))
    ).select(
        *posts.columns,
        *(_metric_z_score(F.col(name), name) for name in COUNTERS),
        quantile_label(F.col("views"), quartile_edges).alias("views_quartile"),
    )


def post_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return posts whose views or likes fall outside the box-plot whiskers."""
    posts = materialize(_read_posts(spark, data_dir).select("post_id", *COUNTERS))
    # Safe to broadcast: one row for each of the two metrics.
    box_stats = F.broadcast(describe(_metric_frequencies(posts, COUNTERS), ["metric"]))
    value = F.col("value")
    low = F.col("whisker_low")
    high = F.col("whisker_high")
    return (
        posts.unpivot("post_id", list(COUNTERS), "metric", "value")
        .join(box_stats, "metric")
        .filter(~value.between(low, high))
        .select(
            "metric",
            "post_id",
            value,
            F.when(value < low, "low").otherwise("high").alias("side"),
            "q1",
            "q3",
            F.when(value < low, low).otherwise(high).cast("bigint").alias("whisker"),
        )
    )


def post_qq_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the percentiles of views and likes per post to compare them in a Q-Q plot."""
    frequencies = _metric_frequencies(_read_posts(spark, data_dir), COUNTERS)
    quantiles = {
        name: F.max(F.when(F.col("metric") == name, F.col("quantile")))
        for name in COUNTERS
    }
    return (
        percentiles(frequencies, ["metric"], range(101))
        .groupBy("percentile")
        .agg(
            *(
                quantile.alias(f"{name}_quantile")
                for name, quantile in quantiles.items()
            )
        )
        .withColumn("figures", _metric_stats_lookup(frequencies))
        .select(
            "*",
            *(_metric_z_score(F.col(f"{name}_quantile"), name) for name in COUNTERS),
        )
        .drop("figures")
    )


def post_metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of post lifetime, views, likes and CTR."""
    return correlations(_read_posts(spark, data_dir), METRICS).withColumnRenamed(
        "n", "posts"
    )


def post_pair_density(
    spark: SparkSession, data_dir: str, *, bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram for each pair of post metrics, for data too large for a scatter plot."""
    posts = materialize(_read_posts(spark, data_dir).select(*METRICS))
    return pair_histograms(posts, METRICS, bins).withColumnRenamed("n", "posts")


def post_density_by_quartile(
    spark: SparkSession, data_dir: str, *, bins: int = BINS
) -> DataFrame:
    """Compute a 2D histogram of views and likes per views quartile to identify subgroups of posts."""
    posts = materialize(
        post_standard_scores(spark, data_dir).select("views_quartile", *COUNTERS)
    )
    return (
        pair_histograms(posts, COUNTERS, bins, split=["views_quartile"])
        .drop("metric_a", "metric_b")
        .withColumnsRenamed({"bin_a": "views_bin", "bin_b": "likes_bin", "n": "posts"})
    )


def _read_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return post_metrics(read_feed(spark, data_dir))


def _metric_frequencies(posts: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    return count_frequencies(unpivot_metrics(posts, metrics), ["metric"])


def _metric_stats_lookup(frequencies: DataFrame) -> Column:
    return as_lookup_map(describe(frequencies, ["metric"]), "metric")


def _metric_z_score(value: Column, metric: str) -> Column:
    stats = F.col("figures")[metric]
    return standard_score(value, stats["mean"], stats["stddev"]).alias(f"{metric}_z")
