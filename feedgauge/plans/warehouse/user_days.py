"""Daily feed and messenger activity per user, used as the input to the rollup."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import likes, sum_columns, views
from feedgauge.functions.segments import ROLLUP_AGES
from feedgauge.functions.times import utc_day
from feedgauge.operators.reshape import explode_variants, union_by_name
from feedgauge.sources.logs import filter_identified, read_feed, read_messages
from feedgauge.timeline import ALL_DAYS, Period

ATTRIBUTES = ("os", "gender", "age")
MESSAGE_COUNTERS = (
    "messages_sent",
    "users_sent",
    "messages_received",
    "users_received",
)
COUNTERS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)


def activity_cube(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Return one row per user and day with a feed action or a sent or received message.

    Each attribute is the minimum non-missing value in that day's feed rows, falling back to the
    user's sent messages. The logs are unioned and aggregated together to avoid an outer join.
    """
    feed_counts = _feed_counts(feed)
    message_counts = _bidirectional_contacts(messages, ATTRIBUTES)
    attributes = (
        F.coalesce(F.min(name), F.min(f"sender_{name}")).alias(name)
        for name in ATTRIBUTES
    )
    return (
        union_by_name([feed_counts, message_counts])
        # min() on strings forces a sort, which is fastest with the highest-cardinality key first.
        .groupBy("user_id", "event_date")
        .agg(*attributes, *sum_columns(*COUNTERS))
        .withColumn("age", ROLLUP_AGES.label("age"))
        .select("event_date", "user_id", *ATTRIBUTES, *COUNTERS)
    )


def user_day_cube(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Return each user's daily feed and messenger activity, with OS, gender and age band."""
    return activity_cube(
        read_feed(spark, data_dir, period), read_messages(spark, data_dir, period)
    )


def feed_user_day(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Count views and likes by user, day, OS, gender and age band."""
    feed = read_feed(spark, data_dir, period)
    return _feed_counts(feed.withColumn("age", ROLLUP_AGES.label("age")))


def message_user_day(
    spark: SparkSession, data_dir: str, *, period: Period = ALL_DAYS
) -> DataFrame:
    """Count messages and distinct contacts per user and day, both sent and received."""
    contacts = _bidirectional_contacts(
        read_messages(spark, data_dir, period), attributes=()
    )
    return contacts.groupBy("event_date", "user_id").agg(
        *sum_columns(*MESSAGE_COUNTERS)
    )


def _feed_counts(feed: DataFrame) -> DataFrame:
    keys = (
        utc_day().alias("event_date"),
        "user_id",
        *(_null_if_empty(name) for name in ATTRIBUTES),
    )
    return filter_identified(feed).groupBy(*keys).agg(views(), likes())


def _bidirectional_contacts(
    messages: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Return a sender row and a receiver row for each sender-receiver pair and day.

    Summing these rows counts distinct contacts without collecting an account's contacts in one
    task, which avoids skew from hot keys such as a support inbox or a notification account.
    """
    min_attributes = (F.min(_null_if_empty(name)).alias(name) for name in attributes)
    contacts = (
        filter_identified(messages)
        .filter(F.col("receiver_id").isNotNull())
        .groupBy("user_id", "receiver_id", utc_day().alias("event_date"))
        .agg(F.count("*").alias("messages"), *min_attributes)
    )
    count = F.col("messages")
    sender = {"user_id": F.col("user_id"), "messages_sent": count, "users_sent": 1}
    sender |= {f"sender_{name}": F.col(name) for name in attributes}
    receiver = {
        "user_id": F.col("receiver_id"),
        "messages_received": count,
        "users_received": 1,
    }
    return contacts.select("event_date", explode_variants([sender, receiver]))


def _null_if_empty(attribute: str) -> Column:
    """Return the attribute column, converting an empty `os` string to null."""
    return (
        F.nullif("os", F.lit("")).alias("os") if attribute == "os" else F.col(attribute)
    )
