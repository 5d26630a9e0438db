"""Test that sketch-based jobs stay close to exact counts, even once sketches leave sparse mode."""

from collections import defaultdict

import numpy as np
import pytest

from feedgauge.plans.profiling import engagement
from feedgauge.plans.profiling.sql import USER_ENGAGEMENT_SQL
from feedgauge.plans.timeseries.activity import rolling_active_users_approx
from feedgauge.sources.sql import FEED, HOUR_START, IDENTIFIED, LIKES, MESSAGES, VIEWS
from feedgauge.streaming.current import stream_active_users_approx
from feedgauge.timeline import DAY, TODAY
from tests.compare import records, run_sql, to_tuples
from tests.logs import generate_messy_logs, view


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    logs = generate_messy_logs(tmp_path_factory.mktemp("crowded"))
    logs.feed(*(view(1000 + i, "2023-07-10 10:00") for i in range(40_000)))
    logs.feed(
        *(view(1, "2023-07-11 10:00", post_id=post_id) for post_id in range(40_000))
    )
    return logs.path


def assert_close(estimates, exact):
    assert estimates == pytest.approx(exact, rel=0.03)


def test_rolling_active_user_estimates_are_close_to_exact_counts(spark, data_dir):
    daily_users = defaultdict(set)
    for product, log in {"feed": FEED, "message": MESSAGES}.items():
        user_days = run_sql(
            data_dir, f"SELECT DISTINCT day, user_id FROM {log} WHERE {IDENTIFIED}"
        )
        for day, user_id in to_tuples(user_days):
            daily_users[product, day].add(user_id)

    rows = to_tuples(rolling_active_users_approx(spark, data_dir))
    assert [row[:2] for row in rows] == sorted(
        key for key in daily_users if key[1] < TODAY
    )
    for product, day, *estimates in rows:
        trailing_users = [daily_users[product, day - lag * DAY] for lag in range(30)]
        assert_close(
            estimates, [len(set().union(*trailing_users[:days])) for days in (1, 7, 30)]
        )


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (
            engagement.user_day_posts_approx,
            f"day, user_id, {LIKES} AS likes, {VIEWS} AS views, count(DISTINCT post_id)",
        ),
        (
            stream_active_users_approx,
            f"{HOUR_START}, country, count(*), count(DISTINCT user_id)",
        ),
    ],
    ids=["posts per user", "users per hour"],
)
def test_only_the_distinct_count_is_approximate(spark, data_dir, job, columns):
    query = f"SELECT {columns} FROM {FEED} WHERE {IDENTIFIED} GROUP BY 1, 2"
    actual = to_tuples(job(spark, data_dir))
    expected = to_tuples(run_sql(data_dir, query))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert_close([row[-1] for row in actual], [row[-1] for row in expected])


def test_approximate_percentiles_are_within_rank_tolerance(spark, data_dir):
    user_engagement = run_sql(data_dir, USER_ENGAGEMENT_SQL)
    rows = records(engagement.engagement_quantiles_approx(spark, data_dir))
    assert len(rows) == 3 * 7
    for row in rows:
        values = np.array(user_engagement[row["metric"]].drop_null())
        rank = row["percentile"] / 100 * len(values)
        tolerance = 0.001 * len(values) + 1
        assert row["users"] == len(values)
        assert (values < row["estimate"]).sum() <= rank + tolerance
        assert (values <= row["estimate"]).sum() >= rank - tolerance
