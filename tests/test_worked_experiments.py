"""Tests for the experiment analyses, using a few users and hand-computed results."""

import math
from itertools import count

import xxhash

from tests.compare import assert_rows
from tests.logs import make_ab_user_actions, view

# CTRs of [0, 1] in control vs. [1, 1] in target. The smoothed control CTRs are 5/12 and 7/12.
FOUR_UNITS = [
    *make_ab_user_actions(1, 1, 0, 1),
    *make_ab_user_actions(2, 1, 1, 1),
    *make_ab_user_actions(3, 2, 1, 1),
    *make_ab_user_actions(4, 2, 1, 1),
]


def compute_hash_bucket(user_id: int) -> int:
    return xxhash.xxh64_intdigest(user_id.to_bytes(8, "little", signed=True)) % 50


def test_hash_split_assigns_each_user_in_split_week_once(logs, result_of):
    logs.feed(*(view(user, "2023-06-23") for user in (0, 1, 2, 3, 3, None)))
    logs.feed(view(4, "2023-06-29 23:59:59", exp_group=None), view(5, "2023-06-30"))
    expected_groups = {(user,): (group,) for user, group in enumerate([2, 2, 2, 2, 4])}
    assert_rows(result_of("hash_split_assignment"), expected_groups)
    assert_rows(result_of("hash_split_balance"), {(2,): (4, 80), (4,): (1, 20)})


def test_user_ctr_is_smoothed_separately_per_arm(logs, result_of):
    logs.feed(
        *make_ab_user_actions(1, 1, 3, 2),
        *make_ab_user_actions(1, 2, 1, 0),
        view(2, "2023-06-30", action="share")
    )
    expected = {
        (1, "control"): (3, 2, 1.5, 1.5),
        (1, "target"): (1, 0, None, None),
        (2, "control"): (0, 0, None, 1.5),
    }
    assert_rows(result_of("experiment_user_ctr"), expected)


def test_bucket_ctr_is_total_likes_over_total_views(logs, result_of):
    bucket = compute_hash_bucket(-7)
    same_bucket_user = next(
        user for user in count(2**40) if compute_hash_bucket(user) == bucket
    )
    logs.feed(
        *make_ab_user_actions(-7, 1, 1, 1),
        *make_ab_user_actions(same_bucket_user, 1, 0, 3),
        *make_ab_user_actions(-7, 2, 1, 0)
    )
    expected = {
        ("control", bucket): (2, 1, 4, 0.25),
        ("target", bucket): (1, 1, 0, None),
    }
    assert_rows(result_of("bucket_ctr"), expected)


def test_welch_has_one_degree_of_freedom_when_one_arm_has_zero_variance(
    logs, result_of
):
    assert len({compute_hash_bucket(user) for user in (1, 2, 3, 4)}) == 4
    logs.feed(*FOUR_UNITS)
    raw = (2, 2, 0.5, 1, -1, 1, 0.5)
    smoothed = (2, 2, 0.5, 1, -6, 1, 1 - 2 * math.atan(6) / math.pi)
    expected = {("user",): raw, ("bucket",): raw, ("smoothed",): smoothed}
    assert_rows(result_of("ctr_welch_tests"), expected)


def test_mann_whitney_counts_ties_as_half_and_applies_tie_correction(logs, result_of):
    logs.feed(*FOUR_UNITS)
    raw = (2, 2, 1, 0.5, math.erfc(0.5 / math.sqrt(2)))
    smoothed = (2, 2, 0, math.sqrt(1.5), math.erfc(math.sqrt(0.75)))
    expected = {("user",): raw, ("bucket",): raw, ("smoothed",): smoothed}
    assert_rows(result_of("ctr_mann_whitney_tests"), expected)


def test_ctr_histogram_bins_include_lower_bound(logs, result_of):
    # In double precision, 100 * 0.29 is just under 29.
    logs.feed(
        *FOUR_UNITS,
        *make_ab_user_actions(5, 2, 29, 100),
        *make_ab_user_actions(6, 1, 1, 0)
    )
    expected = {
        ("control", 0): (0, 0.01, 1),
        ("control", 99): (0.99, 1, 1),
        ("target", 29): (0.29, 0.3, 1),
        ("target", 99): (0.99, 1, 2),
    }
    assert_rows(result_of("ctr_histogram_by_arm"), expected)


def test_ctr_at_threshold_is_assigned_to_low_mode(logs, result_of):
    logs.feed(
        *FOUR_UNITS,
        *make_ab_user_actions(5, 2, 11, 50),
        *make_ab_user_actions(6, 2, 12, 50),
        *make_ab_user_actions(7, 2, 1, 0)
    )
    assert_rows(result_of("ctr_mode_split"), {("low",): (1, 25), ("high",): (3, 75)})


def test_segments_treat_null_country_as_non_germany_and_exclude_other_nulls(
    logs, result_of
):
    logs.feed(*make_ab_user_actions(1, 2, 0, 50, age=16, country=None, os=None))
    logs.feed(*make_ab_user_actions(2, 2, 51, 51, age=56, gender=None))
    low_ctr_segments = {
        "gender": "1",
        "age_group": "0-16",
        "views_group": "0-50",
        "country_is_germany": "false",
    }
    high_ctr_segments = {
        "os": "iOS",
        "age_group": "55+",
        "views_group": "51-150",
        "country_is_germany": "true",
    }
    expected = {
        (*segment, bin_index): (bin_index / 100, 1)
        for bin_index, segments in [(0, low_ctr_segments), (99, high_ctr_segments)]
        for segment in [*segments.items(), ("source", "ads")]
    }
    assert_rows(result_of("segmented_ctr_histogram"), expected)
