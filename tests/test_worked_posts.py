"""Tests for the post analyses, using a few posts and hand-computed results."""

import math

import pytest

from tests.compare import assert_rows
from tests.logs import like, view

POST_LIFE_DAYS_KEY = "post_life_days"


@pytest.fixture
def three_posts(logs):
    """Log three posts with one like each: views 0/2/4, CTR null/50/25%, lifetime null/0/2 days."""
    logs.feed(like(1, None, post_id=1), view(1, "2023-07-01", post_id=None))
    logs.feed(
        like(1, "2023-07-01", post_id=2), *[view(None, "2023-07-01", post_id=2)] * 2
    )
    logs.feed(like(1, "2023-07-03", post_id=3), *[view(1, "2023-07-01", post_id=3)] * 4)


def test_summary_excludes_nulls_per_metric(three_posts, result_of):
    expected = {
        ("views",): (3, 2, 2, 0, 1, 2, 3, 4),
        ("likes",): (3, 1, 0, 1, 1, 1, 1, 1),
        ("ctr_pct",): (2, 37.5, 25 / math.sqrt(2), 25, 31.25, 37.5, 43.75, 50),
        (POST_LIFE_DAYS_KEY,): (2, 1, math.sqrt(2), 0, 0.5, 1, 1.5, 2),
    }
    assert_rows(result_of("post_metric_summary"), expected)


def test_histogram_assigns_max_to_last_bin_and_constant_metric_to_first(
    three_posts, result_of
):
    expected = {
        ("views", 0): (0, 0.2, 1),
        ("views", 10): (2, 2.2, 1),
        ("views", 19): (3.8, 4, 1),
        ("likes", 0): (1, 1, 3),
        ("ctr_pct", 0): (25, 26.25, 1),
        ("ctr_pct", 19): (48.75, 50, 1),
        (POST_LIFE_DAYS_KEY, 0): (0, 0.1, 1),
        (POST_LIFE_DAYS_KEY, 19): (1.9, 2, 1),
    }
    assert_rows(result_of("post_metric_histograms"), expected)


def test_boundary_value_gets_lower_quartile_and_constant_gets_null_z_score(
    three_posts, result_of
):
    expected = {
        (1,): (0, 1, -1, None, 0),
        (2,): (2, 1, 0, None, 1),
        (3,): (4, 1, 1, None, 3),
    }
    assert_rows(result_of("post_standard_scores"), expected)


def test_quantiles_are_interpolated_between_posts(three_posts, result_of):
    expected = {(p,): (p / 25, 1, p / 50 - 1, None) for p in range(101)}
    assert_rows(result_of("post_qq_pairs"), expected)


def test_correlations_exclude_nulls_pairwise(three_posts, result_of):
    expected = {
        (POST_LIFE_DAYS_KEY, "views"): (2, 1),
        (POST_LIFE_DAYS_KEY, "likes"): (2, None),
        (POST_LIFE_DAYS_KEY, "ctr_pct"): (2, -1),
        ("views", "likes"): (3, None),
        ("views", "ctr_pct"): (2, -1),
        ("likes", "ctr_pct"): (2, None),
    }
    assert_rows(result_of("post_metric_correlations"), expected)


def test_density_grids_exclude_nulls_pairwise(three_posts, result_of):
    cells_by_pair = {
        (POST_LIFE_DAYS_KEY, "views"): [(0, 10), (19, 19)],
        (POST_LIFE_DAYS_KEY, "likes"): [(0, 0), (19, 0)],
        (POST_LIFE_DAYS_KEY, "ctr_pct"): [(0, 19), (19, 0)],
        ("views", "likes"): [(0, 0), (10, 0), (19, 0)],
        ("views", "ctr_pct"): [(10, 19), (19, 0)],
        ("likes", "ctr_pct"): [(0, 19), (0, 0)],
    }
    expected = {
        (*pair, *cell): (1,) for pair, cells in cells_by_pair.items() for cell in cells
    }
    assert_rows(result_of("post_pair_density"), expected)


def test_value_on_iqr_fence_is_whisker_not_outlier(logs, result_of):
    # Q1 = 6 and Q3 = 8, so the 1.5 * IQR fences are 3 and 11.
    counts = [0, 6, 6, 6, 7, 8, 8, 11, 12]
    logs.feed(
        *(
            view(1, None, post_id=post)
            for post, n in enumerate(counts)
            for _ in range(n)
        )
    )
    logs.feed(view(1, None, post_id=0, action="View"))
    expected = {("views", 0): (0, "low", 6, 8, 6), ("views", 8): (12, "high", 6, 8, 11)}
    assert_rows(result_of("post_box_outliers"), expected)


def test_density_is_grouped_by_views_quartile(three_posts, result_of):
    expected = {(0, 0, 0): (1,), (1, 10, 0): (1,), (3, 19, 0): (1,)}
    assert_rows(result_of("post_density_by_quartile"), expected)
