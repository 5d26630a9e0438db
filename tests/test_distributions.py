"""Test the distributed statistics against NumPy, pandas and brute-force references."""

import math
import statistics

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.operators import distributions
from feedgauge.operators.density import density_at_values, density_on_grid
from feedgauge.operators.ranking import (
    count_frequencies,
    with_positions,
    with_value_ranks,
)
from tests.compare import make_df, records, to_tuples

random = np.random.default_rng(7)
SAMPLES = {
    "spread": random.normal(0, 100, 500).tolist(),
    "mostly_zero": [0.0] * 300 + random.pareto(1, 200).round().tolist(),
    "narrow": (1e9 + random.random(200)).tolist(),
    "constant": [0.1] * 7,
    "single": [-3.0],
    None: [1.0, 2.0, 4.0, 10.0],
}


def build_frequency_table(spark, samples):
    rows = [
        (name, value) for name, values in samples.items() for value in [*values, None]
    ]
    return count_frequencies(
        make_df(spark, "name string, value double", rows), ["name"]
    )


@given(
    st.lists(
        st.floats(allow_nan=False, allow_infinity=False) | st.sampled_from([0.0, 1.0])
    )
)
def test_ranks_match_brute_force_for_finite_doubles(spark, values):
    ranked_rows = records(
        with_value_ranks(build_frequency_table(spark, {"x": values}), ["name"])
    )
    assert [row["below"] for row in ranked_rows] == [
        sum(value < row["value"] for value in values) for row in ranked_rows
    ]
    assert sum(row["n"] for row in ranked_rows) == len(values)
    assert all(row["total"] == len(values) for row in ranked_rows)


def test_positions_are_dense_and_do_not_depend_on_partitioning(spark):
    users_df = spark.range(50_000).withColumn(
        "arm", F.when(F.col("id") % 5 > 0, "large")
    )
    numbered_df = with_positions(users_df, ["arm"], "id")
    ranges_df = numbered_df.groupBy("arm").agg(
        F.count_distinct("position"), F.min("position"), F.max("position")
    )
    assert set(to_tuples(ranges_df)) == {
        ("large", 40_000, 0, 39_999),
        (None, 10_000, 0, 9_999),
    }
    assert numbered_df.exceptAll(
        with_positions(users_df.repartition(13), ["arm"], "id")
    ).isEmpty()


def test_describe_matches_numpy(spark):
    summaries = records(
        distributions.describe(build_frequency_table(spark, SAMPLES), ["name"])
    )
    assert len(summaries) == len(SAMPLES)
    for row in summaries:
        values = np.array(SAMPLES[row.pop("name")])
        q1, median, q3 = np.percentile(values, [25, 50, 75])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1)) & (values <= q3 + 1.5 * (q3 - q1))
        ]
        expected = {
            "count": len(values),
            "min_value": values.min(),
            "q1": q1,
            "median": median,
            "q3": q3,
            "max_value": values.max(),
            "mean": values.mean(),
            "whisker_low": inliers.min(),
            "whisker_high": inliers.max(),
            "outliers": len(values) - len(inliers),
        }
        if len(values) > 1:
            expected["stddev"] = statistics.stdev(values)
        else:
            assert row.pop("stddev") is None
        assert row == pytest.approx(expected, rel=1e-12)


def test_every_percentile_matches_numpy(spark):
    rows = records(
        distributions.percentiles(
            build_frequency_table(spark, SAMPLES), ["name"], range(101)
        )
    )
    assert len(rows) == 101 * len(SAMPLES)
    expected = [np.percentile(SAMPLES[row["name"]], row["percentile"]) for row in rows]
    assert [row["quantile"] for row in rows] == pytest.approx(expected, rel=1e-11)


def test_tied_values_get_the_same_quantile_label(spark):
    values = [1.0, 2.0, 2.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    edges = [F.lit(float(edge)) for edge in np.percentile(values, [25, 50, 75])]
    labelled_df = make_df(spark, "value double", zip(values)).select(
        distributions.quantile_label(F.col("value"), edges)
    )
    assert [label for (label,) in to_tuples(labelled_df)] == pd.qcut(
        values, 4, labels=False
    ).tolist()


@pytest.mark.parametrize(("bins", "rule"), [(20, 20), (None, "auto")])
def test_histogram_matches_numpy(spark, bins, rule):
    values = SAMPLES["spread"]
    rows = records(
        distributions.histogram(
            build_frequency_table(spark, {"x": values}), ["name"], bins
        )
    )
    bin_counts, edges = np.histogram(values, rule)
    assert {row["bin"]: row["n"] for row in rows} == {
        k: n for k, n in enumerate(bin_counts) if n
    }
    for row in rows:
        assert [row["bin_low"], row["bin_high"]] == pytest.approx(
            edges[row["bin"] :][:2]
        )


@pytest.mark.parametrize("bins", [20, None])
def test_constant_values_fall_in_the_first_bin(spark, bins):
    histogram_df = distributions.histogram(
        build_frequency_table(spark, {"x": [3.0] * 5}), ["name"], bins
    )
    assert to_tuples(histogram_df) == [("x", 0, 3.0, 3.0, 5)]


def test_histogram_splits_share_bin_edges(spark):
    counts_df = build_frequency_table(spark, {"low": [0.0, 1.0], "high": [9.0, 10.0]})
    histogram_df = distributions.histogram(counts_df, [], 2, split=["name"])
    assert to_tuples(histogram_df) == [
        ("high", 1, 5.0, 10.0, 2),
        ("low", 0, 0.0, 5.0, 2),
    ]


def test_correlations_use_pairwise_complete_rows(spark):
    rows = [
        (1.0, 2.0, 0.1),
        (2.0, None, 0.1),
        (3.0, 1.0, 0.1),
        (5.0, 9.0, None),
        (None, 4.0, 0.1),
    ]
    df = make_df(spark, "a double, b double, constant double", rows)
    assert to_tuples(distributions.correlations(df, df.columns)) == [
        ("a", "b", 3, pytest.approx(statistics.correlation([1, 3, 5], [2, 1, 9]))),
        ("a", "constant", 3, None),
        ("b", "constant", 3, None),
    ]


def kernel_density(values, bandwidth, point):
    return statistics.fmean(
        statistics.NormalDist(value, bandwidth).pdf(point) for value in values
    )


def test_densities_match_brute_force_kde(spark):
    ages = [18] * 40 + [19] * 3 + [25] * 10 + [60]
    rows = [("mixed", age, ages.count(age)) for age in set(ages)] + [
        ("same_age", 30, 9)
    ]
    counts_df = make_df(spark, "name string, value int, n bigint", rows)
    stddev = statistics.stdev(ages)

    grid_densities = records(density_on_grid(counts_df, ["name"], points=10))
    scott_bandwidth = stddev * math.pow(len(ages), -0.2)
    grid = np.linspace(18 - 2 * scott_bandwidth, 60 + 2 * scott_bandwidth, 10)
    assert [row["grid_value"] for row in grid_densities] == pytest.approx(grid)
    assert [row["density"] for row in grid_densities] == pytest.approx(
        [kernel_density(ages, scott_bandwidth, point) for point in grid]
    )

    age_densities = records(density_at_values(counts_df, ["name"], factor=0.08))
    expected = {age: kernel_density(ages, 0.08 * stddev, age) for age in ages} | {
        30: None
    }
    assert {row["value"]: row["density"] for row in age_densities} == pytest.approx(
        expected
    )
