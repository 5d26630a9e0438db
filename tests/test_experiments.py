"""Test randomized and iterative experiment jobs against theory and reference implementations."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.operators.mixture import fit_poisson_mixture
from feedgauge.operators.resampling import repeated_samples
from feedgauge.operators.significance import welch_test
from feedgauge.plans.experiments import (
    bootstrap,
    calibration,
    effects,
    linearization,
    shapes,
    sql,
)
from feedgauge.plans.experiments.shapes import INITIAL_RATES
from feedgauge.plans.experiments.units import AB_TEST, Experiment
from feedgauge.sources.reports import read_panel
from tests.compare import assert_results_equal, make_df, records, run_sql, to_tuples
from tests.logs import LogDirectory, like, view
from tests.plain import reference_mixture

EVENT_TIME = "2023-07-01 12:00"
GROUPS = {"control": 1, "target": 2}


def generate_units(seed, num_users, rates):
    """Generate (likes, views) rows, then append a zero-view user and a high-activity outlier."""
    rng = np.random.default_rng(seed)
    views = rng.integers(1, 40, num_users)
    likes = rng.poisson(views * rng.choice(rates, num_users))
    return np.vstack([np.column_stack([likes, views]), [2, 0], [300, 1500]])


UNITS = {
    "control": generate_units(1, 300, [0.2]),
    "target": generate_units(2, 200, [0.08, 0.35]),
}


def build_action_rows(units):
    rows = [
        view(None, EVENT_TIME),
        view(1, None),
        view(1, "2023-07-07"),
        like(1, EVENT_TIME, exp_group=4),
    ]
    for arm, counts in units.items():
        for user, (likes, views) in enumerate(counts):
            rows += [like(user, EVENT_TIME, exp_group=GROUPS[arm])] * likes
            rows += [view(user, EVENT_TIME, exp_group=GROUPS[arm])] * views
    return rows


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    logs = LogDirectory(tmp_path_factory.mktemp("experiment"))
    logs.feed(*build_action_rows(UNITS))
    return logs.path


def user_ctr(arm):
    likes, views = UNITS[arm].T
    return likes[views > 0] / views[views > 0]


def reference_bootstrap(arm, replicates=20_000):
    weights = np.random.default_rng(GROUPS[arm]).poisson(
        1, (replicates, len(UNITS[arm]))
    )
    likes, views = (weights @ UNITS[arm]).T
    return likes / views


def test_experiment_requires_distinct_groups():
    with pytest.raises(ValueError, match="both group 1"):
        Experiment(AB_TEST.period, control=1, target=1)


def test_bootstrap_sums_match_moments_of_independent_poisson_weights(spark, data_dir):
    replicates = bootstrap.poisson_bootstrap_ctr(spark, data_dir).toPandas()
    for arm, rows in replicates.groupby("arm"):
        assert sorted(rows["replicate"]) == list(range(2000))
        sums = rows[["weighted_likes", "weighted_views"]].to_numpy()
        covariance = UNITS[arm].T @ UNITS[arm]
        standardized_bias = (sums.mean(axis=0) - UNITS[arm].sum(axis=0)) / np.sqrt(
            np.diag(covariance)
        )
        assert np.abs(standardized_bias).max() < 0.1
        assert np.cov(sums.T) == pytest.approx(covariance, rel=0.15)


def test_bootstrap_interval_matches_per_user_reference(spark, data_dir):
    (result,) = records(bootstrap.bootstrap_comparison(spark, data_dir))
    pooled_ctr = {
        arm: counts[:, 0].sum() / counts[:, 1].sum() for arm, counts in UNITS.items()
    }
    assert result["difference"] == pytest.approx(
        pooled_ctr["target"] - pooled_ctr["control"]
    )

    control = reference_bootstrap("control")
    target = reference_bootstrap("target")
    assert 0.45 < (control < result["control_median"]).mean() < 0.55
    assert 0.45 < (target < result["target_median"]).mean() < 0.55
    assert 0.012 < (target - control < result["diff_low"]).mean() < 0.04
    assert 0.96 < (target - control < result["diff_high"]).mean() < 0.988


def test_bootstrap_comparison_is_null_for_arm_without_views(spark, logs):
    logs.feed(*build_action_rows({"control": [(1, 4), (2, 8)], "target": [(3, 0)]}))
    comparison_df = bootstrap.bootstrap_comparison(spark, logs.path)
    assert to_tuples(comparison_df) == [(0.25, None, None, 0.25, None, None, None)]


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (bootstrap.poisson_bootstrap_ctr, {"replicates": 50}),
        (calibration.aa_test_pvalues, {"iterations": 50}),
    ],
)
def test_sampling_depends_on_seed_not_row_order(spark, data_dir, logs, job, options):
    reversed_rows = build_action_rows(UNITS)[::-1]
    for start in range(3):
        logs.feed(*reversed_rows[start::3])
    original, reordered, reseeded = (
        job(spark, input_dir, experiment=AB_TEST, seed=seed, **options).toArrow()
        for input_dir, seed in [(data_dir, 5), (logs.path, 5), (data_dir, 6)]
    )
    assert records(original) == records(reordered)
    assert records(original) != records(reseeded)


@pytest.mark.parametrize(
    "job",
    [
        bootstrap.poisson_bootstrap_ctr,
        calibration.aa_test_pvalues,
        effects.ab_test_scorecard,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_dir, job):
    result_df = job(spark, data_dir, experiment=AB_TEST)
    expected = result_df.toArrow()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_results_equal(result_df.toArrow(), expected)


def test_scorecard_matches_sql_tests_and_reference_bootstrap(spark, data_dir):
    scorecard = records(effects.ab_test_scorecard(spark, data_dir))
    rows_by_key = {(row["sample"], row["test"]): row for row in scorecard}
    assert len(scorecard) == 7
    assert {(row["control_users"], row["target_users"]) for row in scorecard} == {
        (302, 202)
    }
    assert all(row["reject"] == (row["p_value"] <= 0.05) for row in scorecard)

    sql_references = [
        ("welch_t", "t", sql.CTR_WELCH_TESTS_SQL),
        ("mann_whitney", "u", sql.CTR_MANN_WHITNEY_TESTS_SQL),
    ]
    for test_name, statistic, query in sql_references:
        for expected in records(run_sql(data_dir, query)):
            row = rows_by_key[expected["sample"], test_name]
            assert row["statistic"] == pytest.approx(expected[statistic])
            assert row["p_value"] == pytest.approx(expected["p_value"])

    control = reference_bootstrap("control")
    target = reference_bootstrap("target")
    expected_t = (control.mean() - target.mean()) / math.sqrt(
        (control.var() + target.var()) / 2000
    )
    assert rows_by_key["bootstrap", "welch_t"]["statistic"] == pytest.approx(
        expected_t, abs=4
    )


def test_histogram_frequencies_sum_to_sample_sizes(spark, data_dir):
    histograms_df = shapes.ctr_sample_histograms(spark, data_dir, replicates=100)
    totals_df = histograms_df.groupBy("sample", "arm").agg(F.sum("frequency"))
    expected = {("bootstrap", arm, 100) for arm in GROUPS} | {
        (row["sample"], arm, row[f"n_{arm}"])
        for row in records(run_sql(data_dir, sql.CTR_WELCH_TESTS_SQL))
        for arm in GROUPS
    }
    assert set(to_tuples(totals_df)) == expected


def test_subsample_moments_match_sampling_without_replacement(spark, data_dir):
    results = calibration.aa_test_pvalues(
        spark, data_dir, experiment=AB_TEST, iterations=4000, sample_size=250
    ).toPandas()
    assert sorted(results["iteration"]) == list(range(4000))
    for arm, size in {"control": 250, "target": 100}.items():
        population = user_ctr(arm)
        means = results[f"mean_{arm}"]
        variance = population.var(ddof=1) / size * (1 - size / len(population))
        assert set(results[f"n_{arm}"]) == {size}
        assert means.mean() == pytest.approx(
            population.mean(), abs=4 * (variance / 4000) ** 0.5
        )
        assert means.var() == pytest.approx(variance, rel=0.1)
        assert results[f"var_{arm}"].mean() == pytest.approx(
            population.var(ddof=1), rel=0.02
        )
    assert abs(results["mean_control"].corr(results["mean_target"])) < 0.07


def test_samples_have_no_duplicates_and_match_across_join_strategies(spark):
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    arm = F.when(F.col("id") < 200, "control").otherwise("target")
    units_df = spark.range(300).withColumns({"arm": arm, "value": F.sqrt("id")})
    sizes = {"control": (200, 150), "target": (100, 100)}
    broadcast_df, shuffled_df = (
        repeated_samples(
            units_df, "arm", "id", sizes, 20, seed=3, max_broadcast_rows=limit
        )
        for limit in (300, 299)
    )
    assert_results_equal(broadcast_df, shuffled_df)
    counts_df = broadcast_df.groupBy("iteration", "arm").agg(
        F.count("*"), F.count_distinct("id")
    )
    assert set(to_tuples(counts_df.drop("iteration"))) == {
        ("control", 150, 150),
        ("target", 100, 100),
    }
    assert records(welch_test(broadcast_df, ["iteration"])) == records(
        welch_test(shuffled_df, ["iteration"])
    )


def test_aa_false_positive_rate_matches_significance_level(spark, logs, output_dir):
    population = generate_units(3, 3000, [0.2])
    logs.feed(*build_action_rows({"control": population, "target": population}))
    options = {"experiment": AB_TEST, "iterations": 4000, "sample_size": 60}
    (summary,) = records(
        calibration.aa_test_calibration(
            spark, logs.path, output_dir=output_dir, **options
        )
    )
    assert (summary["control_users"], summary["target_sample"]) == (3001, 60)
    assert summary["false_positive_rate"] == summary["rejections"] / 4000
    assert summary["false_positive_rate"] == pytest.approx(0.05, abs=0.015)

    panel_df = read_panel(
        spark, output_dir, "aa_calibration_1_2", date(2023, 7, 6), "p_values"
    )
    assert [row["tests"] for row in records(panel_df)] == pytest.approx(
        [200] * 20, abs=60
    )


def test_aa_p_values_are_null_when_arms_are_too_small(spark, logs):
    logs.feed(
        *build_action_rows({"control": [(1, 2)], "target": [(1, 4), (1, 4), (1, 4)]})
    )
    result_df = calibration.aa_test_pvalues(
        spark, logs.path, experiment=AB_TEST, iterations=3
    )
    assert to_tuples(result_df) == [
        (n, 0, 1, None, 0.25, None, None, None) for n in range(3)
    ]


def test_linearized_likes_sum_to_zero_in_control_group(spark, data_dir):
    control_df = linearization.linearized_likes(spark, data_dir).where("exp_group = 1")
    assert control_df.agg(F.sum("linearized_likes")).first()[0] == pytest.approx(
        0, abs=1e-9
    )


def assert_mixture(components_df, iterations):
    rows = records(components_df)
    assert len(rows) == 4
    for row in rows:
        units = [unit for unit in UNITS[row["arm"]] if unit[1] > 0]
        expected = reference_mixture(units, iterations)[row["component"]]
        assert (row["weight"], row["rate"]) == pytest.approx(expected, rel=1e-9)
        assert row.get("users", row.get("units")) == len(units)


def test_mixture_matches_per_user_reference(spark, data_dir):
    assert_mixture(shapes.ctr_mode_mixture(spark, data_dir), iterations=50)


def test_mixture_handles_null_group_key(spark):
    rows = [
        (arm, *unit)
        for arm, units in UNITS.items()
        for unit in units.tolist()
        if unit[1] > 0
    ]
    units_df = make_df(spark, "arm string, likes bigint, views bigint", rows).replace(
        "target", None
    )
    components_df = fit_poisson_mixture(
        units_df, "arm", "likes", "views", INITIAL_RATES, 3
    )
    assert_mixture(components_df.fillna("target"), iterations=3)


def test_mixture_handles_arms_without_likes_and_empty_components(spark):
    rows = [("silent", 0, 5), ("silent", 0, 9), ("one_account", 400_000, 1_000_000)]
    units_df = make_df(spark, "arm string, likes bigint, views bigint", rows)
    components = to_tuples(
        fit_poisson_mixture(units_df, "arm", "likes", "views", INITIAL_RATES, 50)
    )
    assert components[:2] == [
        ("one_account", "high", 1, 1.0, 0.4),
        ("one_account", "low", 1, 0.0, 0.1),
    ]
    assert [rate for *_, rate in components[2:]] == [0, 0]
    assert sum(weight for *_, weight, _ in components[2:]) == pytest.approx(1)
