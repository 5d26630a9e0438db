"""Causal impact of local campaigns on daily active users in the targeted city.

Cities not targeted by any campaign form the control group. The pre-campaign relationship between
the targeted city and the control predicts the counterfactual: its DAU without the campaign.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.times import utc_day
from feedgauge.operators.counterfactuals import regression_impact, structural_impact
from feedgauge.operators.partitioning import broadcast_if_small
from feedgauge.session import materialize
from feedgauge.sources.logs import read_feed, read_table
from feedgauge.timeline import DAY, TODAY, Period

TRAINING_DAYS = 28


def campaign_impact(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    training_days: int = TRAINING_DAYS,
) -> DataFrame:
    """Estimate each campaign's daily and cumulative effect on DAU using linear regression."""
    series_df = _campaign_series(spark, data_dir, today, training_days)
    return _format_report(regression_impact(series_df, ["campaign_id"]))


def campaign_impact_bayesian(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    training_days: int = TRAINING_DAYS,
    seed: int = 0,
) -> DataFrame:
    """Estimate campaign effects with 95% credible intervals using a structural time-series model.

    Each campaign's last row holds the total effect, its interval, and the probability that it is
    positive. Training excludes days when another campaign ran in the same city and days with no
    users in either the city or the control. Estimates are null for a city that had no users.
    """
    campaigns_df = read_table(spark, data_dir, "campaigns")
    day = F.col("day")
    campaign_runs = F.collect_list(F.struct("start_day", "end_day")).over(
        Window.partitionBy("city")
    )
    is_treated = F.exists(
        "runs", lambda run: day.between(run.start_day, F.coalesce(run.end_day, day))
    )
    is_usable = (F.col("step") >= 0) | ~is_treated & (
        F.col("observed") + F.col("control") > 0
    )
    series_df = (
        _campaign_series(spark, data_dir, today, training_days)
        .join(
            campaigns_df.select("campaign_id", campaign_runs.alias("runs")),
            "campaign_id",
        )
        .withColumn("observed", F.when(is_usable, F.col("observed")))
        .drop("runs")
    )
    return _format_report(structural_impact(series_df, ["campaign_id"], seed))


def _campaign_series(
    spark: SparkSession, data_dir: str, today: date, training_days: int
) -> DataFrame:
    """Return targeted-city and control DAU per campaign; step 0 is the campaign's start day."""
    yesterday = F.lit(today - DAY)
    campaigns_df = read_table(spark, data_dir, "campaigns")
    campaign_count, first_start = campaigns_df.agg(
        F.count("*"), F.least(F.min("start_day"), yesterday)
    ).first()
    targeted_cities_df = campaigns_df.select(
        "city", F.col("city").alias("targeted_city")
    ).distinct()
    dau_df = materialize(
        read_feed(
            spark, data_dir, Period(first_start - training_days * DAY, today - DAY)
        )
        .dropna(subset=["user_id", "city"])
        .join(broadcast_if_small(targeted_cities_df, campaign_count), "city", "left")
        .groupBy(F.col("targeted_city").alias("city"), utc_day().alias("day"))
        .agg(F.count_distinct("user_id").alias("observed"))
    )
    control_df = dau_df.filter(F.isnull("city")).select(
        "day", F.col("observed").alias("control")
    )

    last_step = F.datediff(F.least("end_day", yesterday), "start_day")
    return (
        campaigns_df.filter(last_step >= 0)
        .withColumn("step", F.explode(F.sequence(F.lit(-training_days), last_step)))
        .withColumn("day", F.date_add("start_day", "step"))
        .join(dau_df, ["city", "day"], "left")
        .join(control_df, "day", "left")
        .select("campaign_id", "step", "day", "observed", "control")
        .fillna(0, ["observed", "control"])
    )


def _format_report(impact_df: DataFrame) -> DataFrame:
    return impact_df.drop("step").withColumnRenamed("control", "control_users")
