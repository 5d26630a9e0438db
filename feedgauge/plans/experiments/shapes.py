"""User CTR distributions. A treatment can make CTR bimodal without changing its mean."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.functions.segments import (
    EXPERIMENT_AGES,
    EXPERIMENT_VIEWS,
    MAIN_COUNTRY,
    in_country,
)
from feedgauge.operators.distributions import histogram
from feedgauge.operators.mixture import fit_poisson_mixture
from feedgauge.operators.ranking import count_frequencies
from feedgauge.operators.reshape import unpivot_segments, union_by_name, with_share
from feedgauge.plans.experiments.bootstrap import REPLICATES, bootstrap_sample
from feedgauge.plans.experiments.units import (
    AB_TEST,
    Experiment,
    ctr_samples,
    aggregate_units,
    read_units,
)
from feedgauge.session import materialize
from feedgauge.sources.logs import read_feed

CTR_BINS = 100

# The CTR threshold between the target arm's two modes, and initial estimates for each mode.
MODE_THRESHOLD = 0.22
INITIAL_RATES = {"low": 0.1, "high": 0.3}


def ctr_histogram_by_arm(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    bins: int = CTR_BINS,
) -> DataFrame:
    """Compute user CTR histograms for the control and target arms, using shared bins."""
    units = read_units(spark, data_dir, experiment).withColumnRenamed("ctr", "value")
    counts = count_frequencies(units, ["arm"])
    return histogram(counts, [], bins, split=["arm"]).withColumnRenamed("n", "users")


def ctr_sample_histograms(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    bins: int | None = None,
    replicates: int = REPLICATES,
    seed: int = 0,
) -> DataFrame:
    """Compute per-arm histograms of each scorecard sample to help explain differing test results.

    If `bins` is not set, each sample's bin count is derived from its size and spread.
    """
    units = materialize(read_units(spark, data_dir, experiment))
    samples = union_by_name(
        [ctr_samples(units), bootstrap_sample(units, replicates, seed)]
    )
    counts = count_frequencies(samples, ["sample", "arm"])
    return histogram(counts, ["sample"], bins, split=["arm"]).withColumnRenamed(
        "n", "frequency"
    )


def segmented_ctr_histogram(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    bins: int = CTR_BINS,
    main_country: str = MAIN_COUNTRY,
) -> DataFrame:
    """Compute target-arm CTR histograms by OS, gender, age, activity, source and main country."""
    attributes = ["os", "gender", "age_group", "source"]
    derived_cols = {
        "views_group": EXPERIMENT_VIEWS.label("views"),
        f"country_is_{main_country.lower()}": in_country(main_country),
    }
    feed = read_feed(spark, data_dir, experiment.period)
    feed = feed.withColumn("age_group", EXPERIMENT_AGES.label("age"))
    units = aggregate_units(
        feed, [experiment.target], *attributes, "country"
    ).withColumns(derived_cols)

    segment_keys = ["dimension", "dimension_value"]
    segment_ctrs = unpivot_segments(units, [*attributes, *derived_cols], keep=["ctr"])
    counts = count_frequencies(
        segment_ctrs.withColumnRenamed("ctr", "value"), segment_keys
    )
    binned = histogram(counts, [], bins, split=segment_keys)
    return binned.drop("bin_high").withColumnRenamed("n", "users")


def ctr_mode_split(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    threshold: float = MODE_THRESHOLD,
) -> DataFrame:
    """Return the share of target-arm users with CTR at most `threshold`, and the share above it."""
    mode_counts = (
        aggregate_units(
            read_feed(spark, data_dir, experiment.period), [experiment.target]
        )
        .dropna(subset="ctr")
        .groupBy(
            F.when(F.col("ctr") <= threshold, "low")
            .otherwise("high")
            .alias("ctr_group")
        )
        .agg(F.count("*").alias("users"))
    )
    return with_share(mode_counts, "users")


def ctr_mode_mixture(
    spark: SparkSession,
    data_dir: str,
    *,
    experiment: Experiment = AB_TEST,
    iterations: int = 50,
) -> DataFrame:
    """Fit a Poisson mixture per arm to estimate CTR modes and weights without a fixed threshold."""
    units = read_units(spark, data_dir, experiment).filter(F.col("views") > 0)
    modes = fit_poisson_mixture(
        units, "arm", "likes", "views", INITIAL_RATES, iterations
    )
    return modes.withColumnRenamed("units", "users")
