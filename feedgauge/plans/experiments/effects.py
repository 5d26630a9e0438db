"""Significance tests for the treatment effect on CTR between the two arms of an experiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.metrics import ctr, sum_columns
from feedgauge.operators.reshape import (
    unpivot_segments,
    create_literal_df,
    union_by_name,
    with_placeholders,
)
from feedgauge.operators.significance import ARMS, mann_whitney_test, welch_test
from feedgauge.plans.experiments.bootstrap import REPLICATES, bootstrap_sample
from feedgauge.plans.experiments.units import (
    AB_TEST,
    SAMPLES,
    Experiment,
    ctr_samples,
    read_units,
)
from feedgauge.session import materialize

SIGNIFICANCE_LEVEL = 0.05
SEGMENT_DIMENSIONS = ("os", "gender", "source", "country")


def ctr_welch_tests(
    spark: SparkSession, data_dir: str, *, experiment: Experiment = AB_TEST
) -> DataFrame:
    """Run Welch t-tests between the arms on raw, smoothed and bucketed CTR."""
    samples = ctr_samples(materialize(read_units(spark, data_dir, experiment)))
    return _welch_per_sample(samples, SAMPLES).drop("var_control", "var_target")


def ctr_mann_whitney_tests(
    spark: SparkSession, data_dir: str, *, experiment: Experiment = AB_TEST
) -> DataFrame:
    """Run Mann-Whitney U tests between the arms on raw, smoothed and bucketed CTR."""
    samples = ctr_samples(materialize(read_units(spark, data_dir, experiment)))
    return _mann_whitney_per_sample(samples)


def ab_test_scorecard(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    alpha: float = SIGNIFICANCE_LEVEL,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Run seven tests of an experiment's effect on CTR and flag those significant at `alpha`.

    Runs a t-test and a U test on each of raw, smoothed and bucketed CTR, plus a t-test on the
    bootstrap replicates. The bootstrap t-test overstates significance; use `bootstrap_comparison`
    for a valid confidence interval.
    """
    units = materialize(read_units(spark, data_dir, experiment))
    samples = materialize(ctr_samples(units))
    all_samples = union_by_name([samples, bootstrap_sample(units, replicates, seed)])
    tests = [
        ("welch_t", "t", _welch_per_sample(all_samples, [*SAMPLES, "bootstrap"])),
        ("mann_whitney", "u", _mann_whitney_per_sample(samples)),
    ]
    results = union_by_name(
        df.select(
            "sample",
            F.lit(name).alias("test"),
            df[stat_col].alias("statistic"),
            "p_value",
        )
        for name, stat_col, df in tests
    )
    sizes = F.struct(
        *(F.count_if(F.col("arm") == arm).alias(f"{arm}_users") for arm in ARMS)
    )
    return (
        results.withColumn("sizes", units.agg(sizes).scalar())
        .select("sample", "test", "sizes.*", "statistic", "p_value")
        .withColumn("reject", F.col("p_value") <= alpha)
    )


def experiment_effect_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    dimensions: Sequence[str] = SEGMENT_DIMENSIONS,
) -> DataFrame:
    """Run a t-test on user CTR per segment (by default OS, gender, source and country).

    The p-values are not corrected for multiple comparisons, so treat them as exploratory.
    """
    segment_keys = ["dimension", "dimension_value"]
    # Repartition by user before the unpivot fans out rows, so the aggregation needs no shuffle.
    units = read_units(spark, data_dir, experiment, *dimensions).repartition("user_id")
    user_ctrs = (
        unpivot_segments(units, dimensions, keep=["user_id", "arm", "likes", "views"])
        .groupBy(*segment_keys, "user_id", "arm")
        .agg(*sum_columns("likes", "views"))
        .filter(F.col("views") > 0)
        .withColumn("value", ctr())
    )
    return welch_test(user_ctrs, segment_keys).drop("var_control", "var_target")


def _welch_per_sample(samples: DataFrame, names: Sequence[str]) -> DataFrame:
    return welch_test(
        with_placeholders(samples, ({"sample": name} for name in names)), ["sample"]
    )


def _mann_whitney_per_sample(samples: DataFrame) -> DataFrame:
    sample_names = create_literal_df(
        samples.sparkSession, ({"sample": name} for name in SAMPLES)
    )
    results = sample_names.join(
        mann_whitney_test(samples, ["sample"]), "sample", "left"
    )
    return results.fillna(0, ["n_control", "n_target"])
