"""Test experiment power simulation and churn risk scoring."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedgauge.operators import splits
from feedgauge.operators.significance import mann_whitney_test, welch_test
from feedgauge.plans.experiments.power import (
    experiment_power_simulation,
    split_p_values,
)
from feedgauge.plans.retention.churn import churn_risk_scores
from feedgauge.sources.reports import read_panel
from feedgauge.timeline import DAY, TODAY
from tests.compare import assert_results_equal, make_df, records, to_tuples
from tests.logs import parse_utc, like, view

CELL_SCHEMA = "likes bigint, views bigint, count bigint"


def test_split_p_values_match_user_level_tests(spark):
    # View counts are distinct powers of two, so an arm's total views is a bitmask of its users.
    users = [
        (2**exponent * (exponent % 3) // 4, 2**exponent) for exponent in range(2, 14)
    ]
    cells_df = make_df(spark, CELL_SCHEMA, [(*user, 1) for user in users])
    splits_df = splits.simulate_splits(cells_df, [100], 8, 0).withColumns(
        split_p_values()
    )
    actual, samples = {}, []
    for split in records(splits_df):
        control_ctr = split["likes_control"] / split["views_control"]
        for likes, views in users:
            arm = "target" if int(split["views_target"]) & views else "control"
            likes *= 1 + (arm == "target")
            for test_name in split_p_values():
                value = (
                    likes - control_ctr * views
                    if "linearized" in test_name
                    else likes / views
                )
                samples.append((split["iteration"], test_name, arm, value))
                actual[split["iteration"], test_name] = split[test_name]
    samples_df = make_df(
        spark, "iteration int, test string, arm string, value double", samples
    )
    keys = ["iteration", "test"]
    is_rank_test = F.col("test") == "mann_whitney_ctr"
    result_dfs = [
        mann_whitney_test(samples_df.where(is_rank_test), keys),
        welch_test(samples_df.where(~is_rank_test), keys),
    ]
    expected = {
        (r["iteration"], r["test"]): r["p_value"]
        for df in result_dfs
        for r in records(df)
    }
    assert actual == pytest.approx(expected)


def test_splits_apply_lift_and_are_independent_of_range_size(spark, monkeypatch):
    rows = [
        (likes, views, 1 + 99 * (likes % 2))
        for views in (4, 8, 60)
        for likes in range(views)
    ]
    cells_df = make_df(spark, CELL_SCHEMA, rows)
    baseline = splits.simulate_splits(cells_df, [10], 300, 1).toArrow()
    total_likes = sum(likes * count for likes, _, count in rows)
    assert np.mean(baseline["likes_control"]) == pytest.approx(
        0.5 * total_likes, rel=0.005
    )
    assert np.mean(baseline["likes_target"]) == pytest.approx(
        0.55 * total_likes, rel=0.005
    )
    monkeypatch.setattr(splits, "CELLS_PER_RANGE", 10)
    assert_results_equal(
        splits.simulate_splits(cells_df.repartition(3), [10], 300, 1), baseline
    )


def test_simulated_power_matches_normal_approximation(spark, logs):
    likes = np.random.default_rng(0).binomial(40, 0.25, 400)
    rows_per_user = (
        [view(user, "2023-06-29")] * 40 + [like(user, "2023-06-23")] * n
        for user, n in enumerate(likes)
    )
    logs.feed(
        *(row for rows in rows_per_user for row in rows),
        like(999, "2023-06-23"),
        view(998, "2023-06-30")
    )
    results = records(experiment_power_simulation(spark, logs.path))
    assert len(results) == 15 and {
        (row["users"], row["iterations"]) for row in results
    } == {(400, 2000)}
    for row in results:
        lift = row["lift_pct"] / 100
        variance_sum = likes.var() * (1 + (1 + lift) ** 2) + likes.mean() * lift * (
            1 - lift
        )
        noncentrality = lift * likes.mean() / math.sqrt(variance_sum / 200)
        expected = sum(
            math.erfc((1.96 + sign * noncentrality) / math.sqrt(2)) / 2
            for sign in (-1, 1)
        )
        assert row["power"] == pytest.approx(
            expected, abs=0.04 if "welch" in row["test_name"] else 0.08
        )


def test_churn_scores_outperform_active_days_baseline_on_holdout_week(
    spark, sample_dir, output_dir
):
    scores = churn_risk_scores(spark, sample_dir, output_dir=output_dir).toPandas()
    holdout = scores[scores["week"] == date(2023, 7, 16)]
    churned = holdout["lost"].to_numpy(bool)

    def compute_roc_auc(values):
        return (np.sign(values[churned][:, None] - values[~churned]).mean() + 1) / 2

    risks = holdout["risk"].to_numpy()
    assert compute_roc_auc(risks) > compute_roc_auc(-holdout["active_days"].to_numpy())
    assert ((risks - churned) ** 2).mean() < churned.var()
    [metrics] = records(read_panel(spark, output_dir, "churn_risk", TODAY, "quality"))
    assert metrics["roc_auc"] == pytest.approx(compute_roc_auc(risks))
    published_df = read_panel(spark, output_dir, "churn_risk", TODAY, "risks")
    assert (
        published_df.count()
        == scores["lost"].isna().sum()
        == len(scores) - len(holdout)
    )


def test_future_events_change_churn_labels_without_leaking_into_scores(spark, logs):
    rng = np.random.default_rng(1)
    visits = rng.integers([60, 35], size=(200, 2)).tolist()
    logs.feed(
        *(
            view(user, parse_utc("2023-07-22 23:59:59") - days_ago * DAY)
            for user, days_ago in visits
        )
    )
    before_df = churn_risk_scores(spark, logs.path)
    logs.feed(*(view(user, "2023-07-23") for user in range(60)))
    after_df = churn_risk_scores(spark, logs.path).where("week = '2023-07-16'")
    assert_results_equal(after_df.drop("lost"), before_df.drop("lost"))
    assert [
        to_tuples(df.select("lost").distinct()) for df in (before_df, after_df)
    ] == [[(True,)], [(False,)]]
