"""Demographics of the feed's active users over the past month.

The grain is the profile: a distinct combination of user and attributes. A user who changed
location or OS has multiple profiles. Values are compared as logged, without normalization.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import percent
from feedgauge.functions.segments import MAIN_COUNTRY, in_country
from feedgauge.operators.density import density_on_grid
from feedgauge.operators.reshape import unpivot_segments
from feedgauge.session import materialize
from feedgauge.sources.logs import filter_identified, read_feed
from feedgauge.sources.reports import publish_report
from feedgauge.timeline import DAY, TODAY, Period

RECENT_DAYS = 30
ATTRIBUTES = ("gender", "os", "source", "age", "country", "city")
MAX_CHARTED_AGE = 60

# The main country dominates the counts, so the country ranking that includes it is shorter.
TOP_COUNTRIES = 5
TOP_LOCATIONS = 7


def read_recent_feed(spark: SparkSession, data_dir: str, today: date) -> DataFrame:
    """Read feed actions of identified users for today and the previous 30 days."""
    return filter_identified(
        read_feed(spark, data_dir, Period(today - RECENT_DAYS * DAY, today))
    )


def count_profiles(profiles: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Count profiles per combination of `attributes`, in the `users` column."""
    return profiles.groupBy(*attributes).agg(F.count("*").alias("users"))


def count_by_category(
    profile_counts: DataFrame, dimensions: Sequence[str]
) -> DataFrame:
    """Sum the output of `count_profiles` by dimension and dimension value."""
    unpivoted = unpivot_segments(profile_counts, dimensions, keep=["users"])
    return unpivoted.groupBy("dimension", "dimension_value").agg(
        F.sum("users").alias("users")
    )


def rank_top_locations(
    profile_counts: DataFrame, main_country: str = MAIN_COUNTRY
) -> DataFrame:
    """Rank the top countries and cities from `count_profiles`, with and without the main country.

    Shares are relative to all profiles in the scope with a known location, not just the top N.
    """
    partition_cols = ["scope", "dimension"]
    non_main_scope = F.when(~in_country(main_country), f"non_{main_country.lower()}")
    location_counts = (
        unpivot_segments(profile_counts, ["country", "city"], keep=["country", "users"])
        .withColumn(
            "scope", F.explode(F.array_compact(F.array(F.lit("all"), non_main_scope)))
        )
        .groupBy(*partition_cols, F.col("dimension_value").alias("place"))
        .agg(F.sum("users").alias("users"))
    )
    totals = location_counts.groupBy(*partition_cols).agg(F.sum("users").alias("total"))
    rank = F.col("place_rank")
    rank_window = Window.partitionBy(*partition_cols).orderBy(F.desc("users"), "place")
    is_all_countries = (F.col("scope") == "all") & (F.col("dimension") == "country")
    return (
        location_counts.withColumn("place_rank", F.row_number().over(rank_window))
        # A simple rank filter lets Spark keep only each task's top N rows before the shuffle.
        .filter(rank <= TOP_LOCATIONS)
        .filter(~is_all_countries | (rank <= TOP_COUNTRIES))
        .join(totals, partition_cols)
        .select(
            *partition_cols,
            rank,
            "place",
            "users",
            percent("users", "total").alias("share_pct"),
        )
    )


def estimate_age_densities(
    profile_counts: DataFrame, max_age: int = MAX_CHARTED_AGE
) -> DataFrame:
    """Compute a kernel density estimate of age per traffic source from `count_profiles` output."""
    age_counts = (
        profile_counts.filter(F.col("source").isNotNull() & (F.col("age") <= max_age))
        .groupBy("source", F.col("age").alias("value"))
        .agg(F.sum("users").alias("n"))
    )
    densities = density_on_grid(age_counts, ["source"])
    return densities.withColumnsRenamed({"count": "users", "grid_value": "grid_age"})


def active_user_profiles(
    spark: SparkSession, data_dir: str, *, today: date = TODAY
) -> DataFrame:
    """Return the distinct profiles of users active in the feed during the past month."""
    return (
        read_recent_feed(spark, data_dir, today)
        .select("user_id", *ATTRIBUTES)
        .distinct()
    )


def top_geographies(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    main_country: str = MAIN_COUNTRY,
) -> DataFrame:
    """Return the top countries and cities of recent users, with and without the main country."""
    profiles = active_user_profiles(spark, data_dir, today=today)
    return rank_top_locations(
        materialize(count_profiles(profiles, ["country", "city"])), main_country
    )


def age_density_by_source(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    max_age: int = MAX_CHARTED_AGE,
) -> DataFrame:
    """Estimate the age density of recent users for each traffic source."""
    profiles = active_user_profiles(spark, data_dir, today=today)
    return estimate_age_densities(count_profiles(profiles, ["source", "age"]), max_age)


def audience_composition_report(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Break down the past month's feed audience by gender, OS and traffic source.

    Publishes the `audience` report with the `composition`, `places` and `ages` panels, and
    returns `composition`.
    """
    profiles = active_user_profiles(spark, data_dir, today=today)
    profile_counts = materialize(count_profiles(profiles, ATTRIBUTES))
    panels = {
        "composition": count_by_category(profile_counts, ["gender", "os", "source"]),
        "places": rank_top_locations(profile_counts),
        "ages": estimate_age_densities(profile_counts),
    }
    return publish_report(output_dir, "audience", today, panels)["composition"]
