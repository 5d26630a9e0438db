"""Check two-sample significance tests against worked examples and brute-force calculations."""

import math
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from feedgauge.operators.significance import mann_whitney_test, welch_test
from tests.compare import make_df, records

tied_values = st.lists(st.integers(-3, 6).map(lambda x: x / 3), min_size=1, max_size=40)


def run(test_fn, spark, control, target):
    arms = {"control": control, "target": target, "bystander": [99.0]}
    rows = [
        ("only", arm, value)
        for arm, values in arms.items()
        for value in [*values, None]
    ]
    samples_df = make_df(
        spark, "name string, arm string, value double", rows
    ).repartition(5)
    (result,) = records(test_fn(samples_df, ["name"]))
    return result


def test_welch_worked_example(spark):
    result = run(welch_test, spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])
    moments = result["n_control"], result["var_control"], result["mean_target"]
    assert moments == pytest.approx((5, 2.5, 6), rel=1e-12)
    stats = result["t"], result["df"], result["p_value"]
    assert stats == pytest.approx((-1.897367, 5.882353, 0.107531), abs=1e-6)


def test_mann_whitney_worked_example(spark):
    result = run(mann_whitney_test, spark, [1, 2, 3, 4, 5], [2, 4, 6, 8, 10])
    stats = result["u"], result["z"], result["p_value"]
    assert stats == pytest.approx((5, 1.471196, 0.141238), abs=1e-6)


@pytest.mark.parametrize(
    ("control", "target"), [([], [1, 2]), ([1], [1, 2, 3]), ([0.1] * 30, [0.7] * 30)]
)
def test_welch_returns_null_for_too_few_values_or_zero_variance(spark, control, target):
    result = run(welch_test, spark, control, target)
    assert (result["t"], result["df"], result["p_value"]) == (None, None, None)


def test_welch_allows_one_constant_arm(spark):
    result = run(welch_test, spark, [0.1] * 30, [1, 2, 3])
    assert (result["t"], result["df"]) == pytest.approx((-1.9 * math.sqrt(3), 2))


@pytest.mark.parametrize(("control", "target"), [([], [1, 2]), ([0.1] * 3, [0.1] * 4)])
def test_mann_whitney_returns_null_for_empty_arm_or_all_ties(spark, control, target):
    result = run(mann_whitney_test, spark, control, target)
    assert (result["u"], result["z"], result["p_value"]) == (None, None, None)


@given(tied_values, tied_values)
def test_mann_whitney_matches_brute_force_with_tie_correction(spark, control, target):
    control = [*control, 100.0]
    result = run(mann_whitney_test, spark, control, target)

    u = sum((a > b) + (a == b) / 2 for a in control for b in target)
    num_pairs = len(control) * len(target)
    n = len(control) + len(target)
    tie_term = sum(count**3 - count for count in Counter(control + target).values())
    z = (abs(u - num_pairs / 2) - 0.5) / math.sqrt(
        num_pairs / 12 * (n + 1 - tie_term / (n * (n - 1)))
    )
    assert result["u"] == u
    assert (result["z"], result["p_value"]) == pytest.approx(
        (z, min(1, math.erfc(z / 2**0.5)))
    )
