"""Deterministic, hash-based assignment of users to experiment groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.hashing import assign_salted_group
from feedgauge.operators.reshape import with_share
from feedgauge.sources.logs import filter_identified, read_feed
from feedgauge.timeline import AA_WEEK, Period

SALT = "exp_1"
NUM_GROUPS = 5


def hash_split_assignment(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    salt: str = SALT,
    groups: int = NUM_GROUPS,
) -> DataFrame:
    """Assign each active user to a group by salted hash. A new salt gives an independent split."""
    users = (
        filter_identified(read_feed(spark, data_dir, period))
        .select("user_id")
        .distinct()
    )
    return users.withColumn(
        "assigned_group", assign_salted_group("user_id", salt, groups)
    )


def hash_split_balance(
    spark: SparkSession,
    data_dir: str,
    *,
    period: Period = AA_WEEK,
    salt: str = SALT,
    groups: int = NUM_GROUPS,
) -> DataFrame:
    """Return each group's user count and share, to check that a salted split is balanced."""
    assignments = hash_split_assignment(
        spark, data_dir, period=period, salt=salt, groups=groups
    )
    return with_share(
        assignments.groupBy("assigned_group").agg(F.count("*").alias("users")), "users"
    )
