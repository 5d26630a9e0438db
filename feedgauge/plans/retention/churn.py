"""Predict which weekly active feed users will churn the following week."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedgauge.functions.metrics import likes, sum_columns
from feedgauge.functions.times import utc_day
from feedgauge.operators.significance import CONTROL, TARGET, mann_whitney_test
from feedgauge.session import materialize
from feedgauge.sources.logs import filter_identified, read_products
from feedgauge.sources.reports import publish_report
from feedgauge.timeline import TODAY, WEEK, Period, start_of_week

# L2 regularization strength, in equivalent training rows. Stabilizes fits on small datasets.
PRIOR_ROWS = 2.0


def churn_risk_scores(
    spark: SparkSession,
    data_dir: str,
    *,
    today: date = TODAY,
    output_dir: str | None = None
) -> DataFrame:
    """Predict each feed user's churn probability for the last two complete weeks.

    A logistic regression is trained on all earlier weeks. The second-to-last week has known
    labels and serves as the holdout set for evaluation. Publishes the `churn_risk` report with
    the panels `risks` (last week's scores) and `quality` (holdout metrics).
    """
    scoring_week = start_of_week(today) - WEEK
    holdout_week = scoring_week - WEEK
    week = F.col("week")
    weekly_features = materialize(
        build_weekly_features(
            read_products(spark, data_dir, Period.before(scoring_week + WEEK))
        )
    )
    scores = weekly_features.filter(week >= holdout_week).select(
        week,
        "user_id",
        F.col("active_days").cast("int"),
        F.when(week < scoring_week, F.col("lost")).alias("lost"),
        _fit_churn_risk(weekly_features.filter(week < holdout_week)).alias("risk"),
    )
    panels = {
        "risks": scores.filter(week == scoring_week).drop("lost"),
        "quality": evaluate_risk_scores(scores.filter(week == holdout_week)),
    }
    publish_report(output_dir, "churn_risk", today, panels)
    return scores


def build_weekly_features(actions: DataFrame) -> DataFrame:
    """Compute `active_days`, the `lost` label and `features` per user and week with feed activity.

    Features use only data available by the end of that week.
    """
    is_feed = F.col("product") == "feed"
    day = F.col("day")
    week = F.col("week")
    feed_day = F.when(F.col("actions") > 0, day)
    user_weeks = (
        filter_identified(actions)
        .groupBy("user_id", utc_day().alias("day"))
        .agg(
            F.count_if(is_feed).alias("actions"),
            F.count_if(is_feed & (F.col("source") == "ads")).alias("from_ads"),
            F.bool_or(~is_feed).alias("wrote"),
            likes(),
        )
        .groupBy("user_id", F.next_day(F.date_sub(day, 7), "Sunday").alias("week"))
        .agg(
            F.count(feed_day).alias("active_days"),
            F.min(feed_day).alias("first_day"),
            F.max(feed_day).alias("last_day"),
            F.count_if("wrote").alias("message_days"),
            F.max(day).alias("last_seen"),
            *sum_columns("actions", "from_ads", "likes"),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy(F.unix_date(week))

    def count_active_days(week_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("active_days").over(
                user_window.rangeBetween(7 * week_offset, 7 * week_offset)
            )
        )

    tenure = F.datediff(F.date_add(week, 7), F.min("first_day").over(user_window))
    ads_share = F.col("from_ads") / F.col("actions")
    features = [
        F.log("active_days"),
        F.log(F.col("actions") / F.col("active_days")),
        F.col("likes") / F.col("actions"),
        F.datediff("last_day", week),
        F.datediff("last_seen", week),
        F.log1p("message_days"),
        F.log1p(count_active_days(-1)),
        F.log1p(count_active_days(-2)),
        F.log(tenure),
        F.log(F.sum("active_days").over(user_window) / (tenure + 3)),
        ads_share,
        ads_share / F.sqrt(tenure),
    ]
    return user_weeks.filter("active_days > 0").select(
        "user_id",
        week,
        "active_days",
        (count_active_days(1) == 0).alias("lost"),
        F.array(*features).alias("features"),
    )


def evaluate_risk_scores(scores: DataFrame) -> DataFrame:
    """Return one row with ROC AUC and the MSE of both the model and a constant baseline."""
    label = F.col("lost").cast("double")
    arm = F.when(F.col("lost"), CONTROL).otherwise(TARGET)
    samples = scores.select("week", arm.alias("arm"), F.col("risk").alias("value"))
    u_test_result = mann_whitney_test(samples, ["week"])
    roc_auc = u_test_result.select(
        F.try_divide("u", F.col("n_control") * F.col("n_target"))
    ).scalar()
    return scores.agg(
        F.count("*").alias("users"),
        F.count_if("lost").alias("lost_users"),
        F.avg((F.col("risk") - label) ** 2).alias("squared_error"),
        F.var_pop(label).alias("constant_squared_error"),
    ).withColumn("roc_auc", roc_auc)


def _fit_churn_risk(train_df: DataFrame) -> Column:
    """Fit a model and return an expression for the probability of `lost` given `features`.

    Falls back to the Laplace-smoothed churn rate unless both classes are present.
    """
    row_count, churn_count = train_df.agg(F.count("*"), F.count_if("lost")).first()
    if churn_count in (0, row_count):
        return F.lit((churn_count + 1) / (row_count + 2))
    examples = train_df.select(
        array_to_vector("features").alias("features"),
        F.col("lost").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=PRIOR_ROWS / row_count, maxIter=30).fit(
        examples
    )
    terms = (
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
