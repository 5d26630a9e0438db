"""Exact descriptive statistics: quantiles, box plots, histograms and correlations.

Most functions take the output of `ranking.count_frequencies`. Spark's exact `percentile` is
avoided because it holds all of a group's distinct values in the memory of a single task.
"""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.functions.metrics import sample_variance
from feedgauge.operators.ranking import with_value_ranks
from feedgauge.operators.reshape import attach_group_stats, explode_variants

QUARTILES = {"q1": 25, "median": 50, "q3": 75}
WHISKER_IQRS = 1.5

# Prevents floating-point error from moving a value that lies exactly on a boundary across it.
EDGE_TOLERANCE = 1e-9


def percentiles(
    counts_df: DataFrame, group_cols: Sequence[str], levels: Sequence[int]
) -> DataFrame:
    """Return one linearly interpolated `quantile` per group and `percentile` in `levels`."""
    count_below = F.col("below")

    def uses_current_value(level: Column) -> Column:
        return (_percentile_position(level) > count_below - 1) & (
            _percentile_position(level) < count_below + F.col("n")
        )

    matching_levels = F.filter(F.lit(list(levels)), uses_current_value)
    return (
        with_value_ranks(counts_df, group_cols)
        .withColumn("percentile", F.explode(matching_levels))
        .groupBy(*group_cols, "percentile")
        .agg(_interpolate_percentile(F.col("percentile")).alias("quantile"))
    )


def five_number_summary(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `count`, `min_value`, `q1`, `median`, `q3` and `max_value` for each group."""
    return (
        with_value_ranks(counts_df, group_cols)
        .groupBy(*group_cols)
        .agg(
            F.sum("n").alias("count"),
            F.min("value").alias("min_value"),
            *(
                _interpolate_percentile(F.lit(level)).alias(name)
                for name, level in QUARTILES.items()
            ),
            F.max("value").alias("max_value"),
        )
    )


def describe(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return `five_number_summary` plus `mean`, sample `stddev` and box plot statistics.

    `outliers` counts the values more than 1.5 interquartile ranges below `q1` or above `q3`.
    `whisker_low` and `whisker_high` are the minimum and maximum of the remaining values.
    """
    summary_df = five_number_summary(counts_df, group_cols)
    value, n, count, q1, q3 = map(F.col, ("value", "n", "count", "q1", "q3"))
    margin = WHISKER_IQRS * (q3 - q1) + EDGE_TOLERANCE
    inlier_value = F.when(value.between(q1 - margin, q3 + margin), value)
    # Centre on the median for numerical stability: it is within one standard deviation of the mean.
    offset = value - F.col("median")
    sum_squares = F.sum(n * offset * offset) - F.sum(n * offset) ** 2 / count
    return (
        attach_group_stats(counts_df, summary_df, group_cols)
        .groupBy(*summary_df.columns)
        .agg(
            (F.sum(n * value) / count).alias("mean"),
            F.sqrt(F.try_divide(sum_squares, count - 1)).alias("stddev"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            F.sum(F.when(inlier_value.isNull(), n).otherwise(0)).alias("outliers"),
        )
    )


def standard_score(value: Column, mean: Column, stddev: Column) -> Column:
    """Return the z-score of `value`, or null if `stddev` is 0 or null."""
    return F.try_divide(value - mean, stddev)


def quantile_label(value: Column, edges: Sequence[Column]) -> Column:
    """Count the quantile `edges` strictly below `value`. Equal values share a label."""
    return sum((edge < value).cast("int") for edge in edges)


def bin_number(value: Column, low: Column, high: Column, bins: Column | int) -> Column:
    """Return the equal-width bin index. The last bin is closed; a zero-width range gives bin 0."""
    scaled = F.floor(F.try_divide(bins * (value - low), high - low) + EDGE_TOLERANCE)
    return F.when(
        value.isNotNull(), F.least(F.zeroifnull(scaled), F.lit(bins - 1))
    ).cast("int")


def histogram(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    bins: Column | int | None,
    split: Sequence[str] = (),
) -> DataFrame:
    """Return non-empty equal-width bins over each group's range: `bin`, `bin_low`, `bin_high`, `n`.

    Subgroups defined by `split` are counted separately but share the group's bin edges. With
    `bins=None`, the bin count is chosen from each group's size and spread. If `bins` is a column,
    it is evaluated against the group's `five_number_summary`.
    """
    if not isinstance(bins, int):
        bins_expr = _auto_bin_count() if bins is None else bins
        totals_df = (
            counts_df.groupBy(*group_cols, "value").agg(F.sum("n").alias("n"))
            if split
            else counts_df
        )
        ranges_df = five_number_summary(totals_df, group_cols).withColumn(
            "bins", bins_expr
        )
    else:
        min_max_exprs = F.min("value").alias("min_value"), F.max("value").alias(
            "max_value"
        )
        ranges_df = (
            counts_df.groupBy(*group_cols)
            .agg(*min_max_exprs)
            .withColumn("bins", F.lit(bins))
        )
    low, high, num_bins, bin_idx = map(F.col, ("min_value", "max_value", "bins", "bin"))
    return (
        attach_group_stats(counts_df, ranges_df, group_cols)
        .withColumn("bin", bin_number(F.col("value"), low, high, num_bins))
        .groupBy(
            *group_cols,
            *split,
            "bin",
            (low + bin_idx * (high - low) / num_bins).alias("bin_low"),
            (low + (bin_idx + 1) * (high - low) / num_bins).alias("bin_high"),
        )
        .agg(F.sum("n").alias("n"))
    )


def pair_histograms(
    df: DataFrame, metrics: Sequence[str], bins: int, split: Sequence[str] = ()
) -> DataFrame:
    """Compute a 2D histogram (`bin_a`, `bin_b`, `n`) for each metric pair. Reads `df` twice."""
    min_max_exprs = (
        F.struct(F.min(name).alias("low"), F.max(name).alias("high")).alias(name)
        for name in metrics
    )
    ranges = df.agg(F.struct(*min_max_exprs)).scalar()
    binned_df = df.withColumn("ranges", ranges).withColumns(
        {
            name: bin_number(
                F.col(name),
                F.col("ranges")[name]["low"],
                F.col("ranges")[name]["high"],
                bins,
            )
            for name in metrics
        }
    )
    bin_pairs = explode_variants(
        {"metric_a": a, "metric_b": b, "bin_a": F.col(a), "bin_b": F.col(b)}
        for a, b in combinations(metrics, 2)
    )
    return (
        binned_df.select(*split, bin_pairs)
        .dropna(subset=["bin_a", "bin_b"])
        .groupBy("metric_a", "metric_b", *split, "bin_a", "bin_b")
        .agg(F.count("*").alias("n"))
    )


def correlations(df: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Compute Pearson's `correlation` per metric pair over the `n` rows where both are non-null."""

    def correlate_pair(a: str, b: str) -> Column:
        x = F.when(F.col(b).isNotNull(), F.col(a))
        y = F.when(F.col(a).isNotNull(), F.col(b))
        stddev_product = F.sqrt(sample_variance(x) * sample_variance(y))
        return F.struct(
            F.lit(a).alias("metric_a"),
            F.lit(b).alias("metric_b"),
            F.count(x).alias("n"),
            F.try_divide(F.covar_samp(a, b), stddev_product).alias("correlation"),
        )

    pairs = F.array(*(correlate_pair(a, b) for a, b in combinations(metrics, 2)))
    return df.agg(pairs.alias("pairs")).select(F.inline("pairs"))


def _percentile_position(level: Column) -> Column:
    """Return a percentile's zero-based fractional index in the group's sorted values."""
    return (F.col("total") - 1) * level / 100


def _interpolate_percentile(level: Column) -> Column:
    """Build an aggregate that interpolates a percentile between the two nearest ranks."""
    position = _percentile_position(level)
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col("value")))
    return lower + (upper - lower) * F.max(position % 1)


def _auto_bin_count() -> Column:
    """Return the larger of the Sturges and Freedman-Diaconis bin counts.

    The Freedman-Diaconis count is capped at 2 * sqrt(count).
    """
    count = F.col("count")
    fd_width = 2 * (F.col("q3") - F.col("q1")) / F.cbrt(count)
    fd_bins = F.zeroifnull(
        F.try_divide(F.col("max_value") - F.col("min_value"), fd_width)
    )
    return F.ceil(F.greatest(F.log2(count) + 1, F.least(fd_bins, 2 * F.sqrt(count))))
