"""Estimate the uncertainty of each arm's pooled CTR with a user-level Poisson bootstrap."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.operators.resampling import poisson_bootstrap
from feedgauge.operators.significance import ARMS, in_arm
from feedgauge.plans.experiments.units import AB_TEST, Experiment, read_units
from feedgauge.session import materialize

REPLICATES = 2000


def ctr_replicates(units: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Compute weighted likes, weighted views and their ratio `group_ctr` per arm and replicate."""
    weighted = poisson_bootstrap(units, "arm", ["likes", "views"], replicates, seed)
    return weighted.withColumn(
        "group_ctr", F.try_divide("weighted_likes", "weighted_views")
    )


def bootstrap_sample(units: DataFrame, replicates: int, seed: int) -> DataFrame:
    """Return the replicates as the `bootstrap` sample in the long format of `units.ctr_samples`."""
    return ctr_replicates(units, replicates, seed).select(
        "arm", F.lit("bootstrap").alias("sample"), F.col("group_ctr").alias("value")
    )


def poisson_bootstrap_ctr(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Generate bootstrap replicates of each arm's pooled CTR across all its users."""
    return ctr_replicates(read_units(spark, data_dir, experiment), replicates, seed)


def bootstrap_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Return each arm's pooled CTR and bootstrap median, and a 95% CI for target minus control.

    Base decisions on the confidence interval. It converges as replicates are added, whereas a
    t-test across replicates becomes arbitrarily significant.
    """
    units = materialize(
        read_units(spark, data_dir, experiment).select("arm", "likes", "views")
    )
    pooled_ctrs = (
        F.try_divide(F.sum(in_arm(arm, "likes")), F.sum(in_arm(arm, "views"))).alias(
            f"{arm}_ctr"
        )
        for arm in ARMS
    )
    ctr_diff = F.col("target") - F.col("control")
    return (
        ctr_replicates(units, replicates, seed)
        .groupBy("replicate")
        .agg(*(F.max(in_arm(arm, "group_ctr")).alias(arm) for arm in ARMS))
        .agg(
            *(F.median(arm).alias(f"{arm}_median") for arm in ARMS),
            F.percentile(ctr_diff, 0.025).alias("diff_low"),
            F.percentile(ctr_diff, 0.975).alias("diff_high"),
        )
        .withColumn("observed", units.agg(F.struct(*pooled_ctrs)).scalar())
        .select(
            "observed.*",
            (F.col("observed.target_ctr") - F.col("observed.control_ctr")).alias(
                "difference"
            ),
            "control_median",
            "target_median",
            "diff_low",
            "diff_high",
        )
    )
