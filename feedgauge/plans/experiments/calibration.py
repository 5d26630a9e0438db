"""A/A calibration: about 5% of subsample tests between two untreated arms should be significant."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.operators.distributions import bin_number
from feedgauge.operators.resampling import repeated_samples
from feedgauge.operators.reshape import union_by_name
from feedgauge.operators.significance import ARMS, welch_test
from feedgauge.plans.experiments.effects import SIGNIFICANCE_LEVEL
from feedgauge.plans.experiments.units import AA_TEST, Experiment, read_units
from feedgauge.session import materialize
from feedgauge.sources.reports import publish_report

ITERATIONS = 10_000
SAMPLE_SIZE = 500
P_VALUE_BINS = 20


def run_subsample_tests(
    units: DataFrame, iterations: int, sample_size: int, seed: int
) -> DataFrame:
    """Run one Welch t-test on user CTR per `iteration`, resampling both arms each time.

    Only units with views are included, and their counts are added as `control_users` and
    `target_users`. If an arm has at most `sample_size` units, half of them are sampled so that
    samples vary between iterations.
    """
    user_ctrs = materialize(
        units.select("arm", "user_id", F.col("ctr").alias("value")).dropna()
    )
    arm_counts = user_ctrs.agg(
        *(F.count_if(F.col("arm") == arm) for arm in ARMS)
    ).first()
    sizes = {
        arm: (n_users, sample_size if n_users > sample_size else n_users // 2)
        for arm, n_users in zip(ARMS, arm_counts)
    }
    samples = repeated_samples(user_ctrs, "arm", "user_id", sizes, iterations, seed)
    iteration_spine = units.sparkSession.range(iterations, numPartitions=1).select(
        F.col("id").cast("int").alias("iteration")
    )
    return welch_test(
        union_by_name([samples, iteration_spine]), ["iteration"]
    ).withColumns(
        {
            f"{arm}_users": F.lit(n_users).cast("bigint")
            for arm, n_users in zip(ARMS, arm_counts)
        }
    )


def aa_test_pvalues(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AA_TEST,
    iterations: int = ITERATIONS,
    sample_size: int = SAMPLE_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Return all subsample t-tests for an A/A test. P-values should be uniformly distributed."""
    results = run_subsample_tests(
        read_units(spark, data_dir, experiment), iterations, sample_size, seed
    )
    return results.drop("t", "df", "control_users", "target_users")


def aa_test_calibration(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AA_TEST,
    iterations: int = ITERATIONS,
    sample_size: int = SAMPLE_SIZE,
    alpha: float = SIGNIFICANCE_LEVEL,
    seed: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Measure the false positive rate of subsample t-tests between two untreated arms.

    Publishes the `aa_calibration_<control>_<target>` report for the last day of the period, with
    a `summary` panel and a `p_values` histogram panel. Returns the summary.
    """
    units = read_units(spark, data_dir, experiment)
    results = materialize(run_subsample_tests(units, iterations, sample_size, seed))
    p_value = F.col("p_value")
    summary = results.agg(
        *(F.max(f"{arm}_users").alias(f"{arm}_users") for arm in ARMS),
        *(F.max(f"n_{arm}").alias(f"{arm}_sample") for arm in ARMS),
        F.count("*").alias("iterations"),
        F.count_if(p_value <= alpha).alias("rejections"),
    ).withColumn("false_positive_rate", F.try_divide("rejections", "iterations"))
    p_value_histogram = (
        results.dropna(subset="p_value")
        .groupBy(bin_number(p_value, F.lit(0), F.lit(1), P_VALUE_BINS).alias("bin"))
        .agg(
            (F.col("bin") / P_VALUE_BINS).alias("bin_low"), F.count("*").alias("tests")
        )
    )
    report_name = f"aa_calibration_{experiment.control}_{experiment.target}"
    panels = {"summary": summary, "p_values": p_value_histogram}
    return publish_report(
        output_dir, report_name, experiment.period.days()[-1], panels
    )["summary"]
