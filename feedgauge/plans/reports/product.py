"""The 30-day report on users of the feed, the messenger, and both products.

The grain is the user-day: one user with one set of attributes on one day. The products overlap:
`shared` duplicates each `feed` user-day whose user also sent a message that day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr_pct, likes, percent, views
from feedgauge.functions.times import utc_day
from feedgauge.operators.density import density_at_values
from feedgauge.operators.reshape import explode_variants, union_by_name
from feedgauge.plans.reports.visits import update_visit_history
from feedgauge.session import materialize
from feedgauge.sources.logs import filter_identified, read_feed, read_messages
from feedgauge.sources.reports import publish_report
from feedgauge.timeline import DAY, TODAY, Period

REPORT_DAYS = 30
ATTRIBUTES = ("age", "gender", "os", "source")

# The age profile excludes the sparse tail at or above this age and applies only light smoothing.
AGE_LIMIT = 50
AGE_BANDWIDTH_FACTOR = 0.08


def user_days_by_product(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Aggregate to one row per product and user-day, with null for counts that do not apply."""
    group_keys = [utc_day().alias("day"), "user_id", *ATTRIBUTES]
    feed_days = filter_identified(feed).groupBy(*group_keys).agg(likes(), views())
    message_days = (
        filter_identified(messages).groupBy(*group_keys).agg(F.count("*").alias("sent"))
    )
    return _with_shared_days(union_by_name([feed_days, message_days]))


def _with_shared_days(user_days: DataFrame) -> DataFrame:
    """Label user-days as `feed` (`likes`, `views`) or `message` (`sent`) and add `shared` rows."""
    is_feed = F.col("sent").isNull()
    sent_that_day = F.col("sent_that_day")
    base_product = F.when(is_feed, "feed").otherwise("message")
    shared_product = F.when(is_feed & sent_that_day.isNotNull(), "shared")
    product_rows = explode_variants(
        [
            {"product": base_product, "messages_sent": F.col("sent")},
            {"product": shared_product, "messages_sent": sent_that_day},
        ]
    )
    return (
        user_days.withColumn(
            "sent_that_day", F.sum("sent").over(Window.partitionBy("user_id", "day"))
        )
        .select("*", product_rows)
        .dropna(subset="product")
        .select(
            "product", "day", "user_id", *ATTRIBUTES, "likes", "views", "messages_sent"
        )
    )


def audience_segments(user_days: DataFrame) -> DataFrame:
    """Aggregate user-days by day, product and attributes as the common input for the panels."""
    return user_days.groupBy("day", "product", *ATTRIBUTES).agg(
        F.count("*").alias("users"),
        *(F.sum(name).alias(name) for name in ("views", "likes", "messages_sent")),
    )


def engagement_panel(segments: DataFrame) -> DataFrame:
    """Compute users, feed activity and the percentage of users from ads per day and product.

    The ads share is null unless there are both ads and organic users.
    """

    def sum_source_users(source: str) -> Column:
        return F.sum(F.when(F.col("source") == source, F.col("users"))).alias(source)

    total_aggs = (F.sum(name).alias(name) for name in ("users", "views", "likes"))
    return (
        segments.groupBy("day", "product")
        .agg(*total_aggs, sum_source_users("ads"), sum_source_users("organic"))
        .withColumns(
            {
                "ctr_pct": ctr_pct(),
                "views_per_user": F.try_divide("views", "users"),
                "ads_pct": percent("ads", F.col("ads") + F.col("organic")),
            }
        )
        .drop("ads", "organic")
    )


def shared_os_panel(segments: DataFrame) -> DataFrame:
    """Count users of both products per day and operating system."""
    return (
        segments.filter((F.col("product") == "shared") & F.col("os").isNotNull())
        .groupBy("day", "os")
        .agg(F.sum("users").alias("users"))
    )


def age_panel(segments: DataFrame, age_limit: int = AGE_LIMIT) -> DataFrame:
    """Compute user-days, share and smoothed density for each age, per product and gender."""
    group_keys = ["product", "gender"]
    age_counts = (
        segments.filter(F.col("gender").isNotNull() & (F.col("age") < age_limit))
        .groupBy(*group_keys, F.col("age").alias("value"))
        .agg(F.sum("users").alias("n"))
        .withColumn(
            "share_pct", percent("n", F.sum("n").over(Window.partitionBy(*group_keys)))
        )
    )
    profile = density_at_values(age_counts, group_keys, AGE_BANDWIDTH_FACTOR)
    return profile.withColumnsRenamed({"value": "age", "n": "user_days"})


def product_user_days(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, days: int = REPORT_DAYS
) -> DataFrame:
    """Return daily counts per user for feed, messenger and shared use (30 days by default)."""
    period = Period.before(today, days)
    return user_days_by_product(
        read_feed(spark, data_dir, period), read_messages(spark, data_dir, period)
    )


def shared_dau_by_os(
    spark: SparkSession, data_dir: str, *, today: date = TODAY, days: int = REPORT_DAYS
) -> DataFrame:
    """Count daily active users of both the feed and the messenger, by operating system."""
    user_days = product_user_days(spark, data_dir, today=today, days=days)
    return shared_os_panel(user_days.withColumn("users", F.lit(1)))


def age_profile_by_product(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    days: int = REPORT_DAYS,
    age_limit: int = AGE_LIMIT,
) -> DataFrame:
    """Compute the age distribution by product and gender, counting users once per active day."""
    user_days = product_user_days(spark, data_dir, today=today, days=days)
    return age_panel(user_days.withColumn("users", F.lit(1)), age_limit)


def product_report(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    days: int = REPORT_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the product report on feed, messenger and shared users.

    The `product` report has the panels `engagement` (CTR, views per user and ads share),
    `shared_by_os`, `lifecycle` and `ages`. Returns `engagement`. Later runs with the same
    `output_dir` aggregate only days with new log rows and share the results with the dashboards.
    """
    history = update_visit_history(spark, data_dir, today, output_dir)
    is_feed = F.col("product") == "feed"
    recent_visits = history.visits.dropna(subset="user_id").filter(
        F.col("day") >= today - days * DAY
    )
    user_days = recent_visits.select(
        *("day", "user_id", *ATTRIBUTES),
        *(F.when(is_feed, F.col(name)).alias(name) for name in ("likes", "views")),
        F.when(~is_feed, F.col("actions")).alias("sent"),
    )
    segments = materialize(audience_segments(_with_shared_days(user_days)))
    panels = {
        "engagement": engagement_panel(segments),
        "shared_by_os": shared_os_panel(segments),
        "lifecycle": history.lifecycle().filter(is_feed).drop("product"),
        "ages": age_panel(segments),
    }
    return publish_report(output_dir, "product", today, panels)["engagement"]
