"""Daily cohort retention, comparing users acquired through ads with organic users.

A user's cohort is their `start_day`: the first day they appear in the feed log, regardless of
action or source. Computing it requires scanning the log from the beginning. The two main jobs
skip that scan if `first_seen` is the path of the table maintained by `user_first_seen_merge`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr, likes, percent, sum_columns, views
from feedgauge.functions.segments import RETENTION_AGES, SOURCES
from feedgauge.functions.times import utc_day
from feedgauge.operators.distributions import EDGE_TOLERANCE, histogram
from feedgauge.operators.reshape import unpivot_array_segments, explode_variants
from feedgauge.session import materialize
from feedgauge.sources.logs import filter_identified, read_feed
from feedgauge.timeline import AD_CAMPAIGN_DAY, DAY, TODAY, WEEK, Period

# Cohort date ranges around the ad campaign, and the end of their observation period.
COHORT_PERIOD = Period(date(2023, 7, 2), date(2023, 7, 20))
MATRIX_COHORT_PERIOD = Period(AD_CAMPAIGN_DAY - WEEK, COHORT_PERIOD.last)
LAST_OBSERVED_DAY = date(2023, 7, 23)

CURVE_DIMENSIONS = ("gender", "os", "source", "age_group")


def user_days_with_source_flags(
    feed: DataFrame, earliest: date | None = None, start_days: DataFrame | None = None
) -> DataFrame:
    """Return one row per user and active `day`, with `start_day` and a flag for each source.

    If `earliest` is given, earlier activity dates are clamped to it. Start days are joined from
    `start_days` if provided; otherwise `feed` must contain the full history.
    """
    day = utc_day() if earliest is None else F.greatest(utc_day(), F.lit(earliest))
    user_days = (
        filter_identified(feed)
        .groupBy("user_id", day.alias("day"))
        .agg(
            *(F.bool_or(F.col("source") == source).alias(source) for source in SOURCES)
        )
    )
    if start_days is not None:
        return user_days.join(start_days, "user_id")
    return user_days.withColumn(
        "start_day", F.min("day").over(Window.partitionBy("user_id"))
    )


def cohort_retention(
    feed: DataFrame, cohorts: Period, start_days: DataFrame | None = None
) -> DataFrame:
    """Compute active users and retention for each source, per cohort and day.

    Retention is a percentage of the cohort's peak daily user count for that source.
    `gap_pp` is organic retention minus ads retention, in percentage points.
    """
    first_cohort_day = cohorts.days()[0]
    last_cohort_day = cohorts.last
    cohort_window = Window.partitionBy("start_day")
    user_counts = (
        # Earlier history is only needed to exclude users, so collapse it to one row per user.
        user_days_with_source_flags(
            feed, earliest=first_cohort_day - DAY, start_days=start_days
        )
        .filter(F.col("start_day").between(first_cohort_day, last_cohort_day))
        .groupBy("start_day", "day")
        .agg(*(F.count_if(source).alias(f"users_{source}") for source in SOURCES))
    )
    return (
        user_counts.select(
            "start_day",
            "day",
            "users_ads",
            F.max("users_ads").over(cohort_window).alias("users_ads_start"),
            "users_organic",
            F.max("users_organic").over(cohort_window).alias("users_organic_start"),
        )
        .withColumns(
            {
                f"retention_{source}_pct": percent(
                    f"users_{source}", f"users_{source}_start"
                )
                for source in SOURCES
            }
        )
        .withColumn(
            "gap_pp", F.col("retention_organic_pct") - F.col("retention_ads_pct")
        )
    )


def retention_matrix(
    retention: DataFrame, value_col: str, period: Period, *group_keys: str
) -> DataFrame:
    """Pivot a `cohort_retention` column to one row per cohort and one column per calendar day."""
    pivot_aggs = (
        F.max(F.when(F.col("day") == day, F.col(value_col))).alias(
            f"day_{day:%Y_%m_%d}"
        )
        for day in period.days()
    )
    return (
        retention.dropna(subset=value_col)
        .groupBy(*group_keys, "start_day")
        .agg(*pivot_aggs)
    )


def cohort_retention_by_source(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: Period = COHORT_PERIOD,
    last_day: date = LAST_OBSERVED_DAY,
    first_seen: str | None = None,
) -> DataFrame:
    """Compute each cohort's daily ads and organic retention, and the gap between them."""
    if first_seen:
        feed = read_feed(spark, data_dir, Period(cohorts.first, last_day))
        return cohort_retention(feed, cohorts, _read_start_days(spark, first_seen))
    return cohort_retention(read_feed(spark, data_dir, Period(last=last_day)), cohorts)


def retention_gap_matrix(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: Period = MATRIX_COHORT_PERIOD,
    last_day: date = LAST_OBSERVED_DAY,
) -> DataFrame:
    """Build the cohort-by-day heat map of organic minus ads retention, in percentage points."""
    retention = cohort_retention_by_source(
        spark, data_dir, cohorts=cohorts, last_day=last_day
    )
    return retention_matrix(retention, "gap_pp", Period(cohorts.first, last_day))


def retention_matrix_by_source(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: Period = COHORT_PERIOD,
    last_day: date = LAST_OBSERVED_DAY,
) -> DataFrame:
    """Build cohort-by-day heat maps of retention percentage, one for ads and one for organic."""
    retention = cohort_retention_by_source(
        spark, data_dir, cohorts=cohorts, last_day=last_day
    )
    source_rows = explode_variants(
        {"source": source, "retention_pct": F.col(f"retention_{source}_pct")}
        for source in SOURCES
    )
    unpivoted = retention.select("start_day", "day", source_rows)
    return retention_matrix(
        unpivoted, "retention_pct", Period(cohorts.first, last_day), "source"
    )


def cohort_mean_gap(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: Period = COHORT_PERIOD,
    last_day: date = LAST_OBSERVED_DAY,
) -> DataFrame:
    """Compute each cohort's mean organic minus ads retention gap to help identify outliers."""
    return (
        cohort_retention_by_source(spark, data_dir, cohorts=cohorts, last_day=last_day)
        .dropna(subset="gap_pp")
        .groupBy("start_day")
        .agg(F.count("*").alias("days_observed"), F.avg("gap_pp").alias("mean_gap_pp"))
    )


def cohort_gap_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    cohorts: Period = COHORT_PERIOD,
    last_day: date = LAST_OBSERVED_DAY,
) -> DataFrame:
    """Build a histogram of the cohorts' mean retention gaps to show the typical range.

    The bin count is the larger of the Sturges and Freedman-Diaconis estimates.
    """
    gaps = cohort_mean_gap(spark, data_dir, cohorts=cohorts, last_day=last_day)
    gap_counts = materialize(
        gaps.groupBy(F.col("mean_gap_pp").alias("value")).count().toDF("value", "n")
    )
    value_range = F.col("max_value") - F.col("min_value")
    iqr = F.col("q3") - F.col("q1")
    fd_bins = F.when(iqr >= EDGE_TOLERANCE, value_range * F.cbrt("count") / (2 * iqr))
    estimated_bins = F.ceil(F.greatest(F.log2("count") + 1, fd_bins) - EDGE_TOLERANCE)
    bin_count = F.when(value_range >= EDGE_TOLERANCE, estimated_bins).otherwise(1)
    return histogram(gap_counts, [], bin_count).withColumnRenamed("n", "cohorts")


def day_n_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    day_numbers: Sequence[int] = (7, 14),
) -> DataFrame:
    """Compute exact day-N retention per cohort and source, for days 7 and 14 by default."""
    day_number = F.datediff("day", "start_day")
    day_offsets = sorted({0, *day_numbers})
    cohort_counts = (
        user_days_with_source_flags(read_feed(spark, data_dir, Period.before(today)))
        .groupBy("start_day")
        .agg(
            *(
                F.count_if(F.col(source) & (day_number == n)).alias(f"{source}_{n}")
                for source in SOURCES
                for n in day_offsets
            )
        )
    )
    retention_rows = explode_variants(
        {
            "source": source,
            "day_number": n,
            "users_start": F.col(f"{source}_0"),
            "users_on_day": F.col(f"{source}_{n}"),
        }
        for source in SOURCES
        for n in sorted(set(day_numbers))
    )
    return (
        cohort_counts.select("start_day", retention_rows)
        .filter(
            (F.col("users_start") > 0) & (F.date_add("start_day", "day_number") < today)
        )
        .withColumn("retention_pct", percent("users_on_day", "users_start"))
    )


def retention_curves_by_segment(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Compute retention by days since first visit for each audience segment, across all cohorts.

    A user belongs to every segment they appeared in on their first day, and is eligible for a day
    number once that day has ended.
    """
    day_number = F.col("day_number")
    first_day_aggs = (
        F.collect_set(F.when(day_number == 0, F.col(name))).alias(name)
        for name in CURVE_DIMENSIONS
    )
    user_activity = (
        filter_identified(read_feed(spark, data_dir, Period.before(today)))
        .withColumns({"day": utc_day(), "age_group": RETENTION_AGES.label("age")})
        .select("user_id", "day", *CURVE_DIMENSIONS)
        .distinct()
        .withColumn("start_day", F.min("day").over(Window.partitionBy("user_id")))
        .withColumn("day_number", F.datediff("day", "start_day"))
        .groupBy("user_id", "start_day")
        .agg(F.collect_set("day_number").alias("day_numbers"), *first_day_aggs)
    )
    segment_keys = ["dimension", "dimension_value"]
    cohort_days = (
        unpivot_array_segments(
            user_activity, CURVE_DIMENSIONS, keep=["start_day", "day_numbers"]
        )
        .withColumn("day_number", F.explode("day_numbers"))
        .groupBy(*segment_keys, "start_day", "day_number")
        .count()
    )
    # Emit each cohort's size at its last complete day number. A cumulative sum in descending
    # day order then gives the eligible user count for each day number.
    user_count = F.col("count")
    cohort_age_days = F.datediff(F.lit(today - DAY), "start_day")
    count_rows = explode_variants(
        [
            {"day_number": day_number, "retained": user_count},
            {
                "day_number": cohort_age_days,
                "reached": F.when(day_number == 0, user_count),
            },
        ]
    )
    cumulative_window = Window.partitionBy(*segment_keys).orderBy(F.desc("day_number"))
    return (
        cohort_days.select(*segment_keys, count_rows)
        .groupBy(*segment_keys, "day_number")
        .agg(*sum_columns("retained", "reached"))
        .withColumn("eligible", F.sum("reached").over(cumulative_window))
        .filter(F.col("retained") > 0)
        .select(*segment_keys, "day_number", "eligible", "retained")
        .withColumn("retention_pct", percent("retained", "eligible"))
    )


def campaign_cohort_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    campaign_day: date = AD_CAMPAIGN_DAY,
    control_day: date | None = None,
    source: str = "ads",
    horizon: int = 7,
    first_seen: str | None = None,
) -> DataFrame:
    """Compare first-week retention and engagement between a campaign cohort and a control cohort.

    `control_day` is the control cohort's start day and defaults to one week before the campaign.
    `views_per_user` counts distinct posts, whereas `ctr` counts every view.
    """
    control_day = control_day or campaign_day - WEEK
    cohort_dates = (campaign_day, control_day)
    if first_seen:
        start_days = _read_start_days(spark, first_seen)
    else:
        history = filter_identified(
            read_feed(spark, data_dir, Period(last=max(cohort_dates)))
        )
        start_days = history.groupBy("user_id").agg(
            utc_day(F.min("time")).alias("start_day")
        )
    cohort_users = start_days.filter(F.col("start_day").isin(*cohort_dates))
    observation_periods = (Period(day, day + horizon * DAY) for day in cohort_dates)
    user_days = (
        filter_identified(read_feed(spark, data_dir, *observation_periods))
        .filter(F.col("source") == source)
        .groupBy("user_id", utc_day().alias("day"))
        .agg(likes(), views(), F.count_distinct("post_id").alias("unique_views"))
    )
    cohort_label = F.when(
        F.col("start_day") == campaign_day, "campaign-sourced"
    ).otherwise("non-campaign control")
    return (
        user_days.join(cohort_users, "user_id")
        .withColumns(
            {"cohort": cohort_label, "day_number": F.datediff("day", "start_day")}
        )
        .filter(F.col("day_number") <= horizon)
        .groupBy("cohort", "day_number")
        .agg(
            F.count("*").alias("users"), *sum_columns("likes", "views", "unique_views")
        )
        .withColumn("cohort_size", F.max("users").over(Window.partitionBy("cohort")))
        .select(
            "cohort",
            "day_number",
            "users",
            "cohort_size",
            "likes",
            "views",
            "unique_views",
        )
        .withColumns(
            {
                "likes_per_user": F.try_divide("likes", "users"),
                "views_per_user": F.try_divide("unique_views", "users"),
                "ctr": ctr(),
                "retention_pct": percent("users", "cohort_size"),
            }
        )
    )


def _read_start_days(spark: SparkSession, first_seen: str) -> DataFrame:
    """Read each user's earliest start day; an uncompacted table may have several rows per user."""
    first_seen_df = spark.read.parquet(first_seen)
    return first_seen_df.groupBy("user_id").agg(F.min("start_day").alias("start_day"))
