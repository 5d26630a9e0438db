"""Test retention jobs on small datasets with hand-computed expected results."""

from datetime import date

import pytest

from feedgauge.plans.retention import cohorts, drop, lifecycle
from feedgauge.plans.warehouse.late_arrivals import user_first_seen_merge
from feedgauge.timeline import WEEK, Period
from tests.compare import assert_results_equal, list_parquet_files, to_tuples
from tests.logs import parse_utc, like, view


def test_lifecycle_excludes_reactivated_users_and_weeks_around_data_gaps(spark, logs):
    active_weeks = {1: [0, 1, 2, 3, 5, 6], 2: [1, 3], 3: [-30, 1]}
    saturday = parse_utc("2023-06-10 23:59")
    logs.feed(
        *(
            view(user, saturday + n * WEEK)
            for user in active_weeks
            for n in active_weeks[user]
        )
    )
    assert to_tuples(lifecycle.weekly_lifecycle(spark, logs.path)) == [
        (date(2023, 6, 11), 1, 1, 0),
        (date(2023, 6, 18), 0, 1, -2),
        (date(2023, 6, 25), 0, 1, 0),
        (date(2023, 7, 16), 0, 1, 0),
    ]


def test_cohort_includes_only_new_users(spark, logs):
    logs.feed(
        view(1, "2020-01-01", source=None, action=None),
        *(view(user, "2023-03-01") for user in (1, 2, 3)),
        view(4, "2023-03-01", source="organic"),
        view(2, "2023-03-02"),
        view(2, "2023-03-02", source="organic"),
        view(3, "2023-03-03", source="referral"),
    )
    start = date(2023, 3, 1)
    retention_df = cohorts.cohort_retention_by_source(
        spark, logs.path, cohorts=Period(start, start)
    )
    assert to_tuples(retention_df.drop("start_day")) == [
        (start, 2, 2, 1, 1, 100.0, 100.0, 0.0),
        (date(2023, 3, 2), 1, 2, 1, 1, 50.0, 100.0, 50.0),
        (date(2023, 3, 3), 0, 2, 0, 1, 0.0, 0.0, 0.0),
    ]


@pytest.mark.parametrize(
    "job", [cohorts.cohort_retention_by_source, cohorts.campaign_cohort_quality]
)
def test_first_seen_table_preserves_cohorts_after_old_logs_are_deleted(
    spark, logs, output_dir, job
):
    logs.feed(view(1, "2023-01-01"))
    old_files = list_parquet_files(f"{logs.path}/feed_actions.parquet")
    logs.feed(*(view(user, "2023-07-13") for user in (1, 2, 3)), like(2, "2023-07-15"))
    expected = job(spark, logs.path).toArrow()
    user_first_seen_merge(spark, logs.path, output_dir=output_dir)
    for file in old_files:
        file.unlink()
    assert_results_equal(
        job(spark, logs.path, first_seen=f"{output_dir}/user_first_seen"), expected
    )


def test_recent_users_are_not_yet_eligible_for_later_days(spark, logs):
    visits = {1: [28, 29, 31], 2: [28], 3: [30, 31], 4: [31]}
    logs.feed(
        *(view(user, f"2023-07-{day}") for user in visits for day in visits[user])
    )
    curve_df = cohorts.retention_curves_by_segment(spark, logs.path).filter(
        "dimension = 'os'"
    )
    counts_df = curve_df.select("day_number", "eligible", "retained")
    assert to_tuples(counts_df) == [(0, 4, 4), (1, 3, 2), (3, 2, 1)]


def test_drop_groups_exclude_new_users_and_count_activity_on_respective_days(
    spark, logs
):
    earlier_day = "2023-03-01"
    drop_day = "2023-03-10"
    control_day = "2023-03-12"
    logs.feed(
        *(view(user, earlier_day) for user in (1, 2, 5)),
        view(1, drop_day),
        like(1, control_day),
        like(2, control_day),
        view(3, drop_day),
        view(4, control_day),
        view(5, "2023-03-11"),
    )
    user_groups_df = drop.drop_user_groups(
        spark, logs.path, drop_day=date(2023, 3, 10), day_after=date(2023, 3, 12)
    )
    activity_df = user_groups_df.select("user_id", "drop_group", "likes", "views")
    assert to_tuples(activity_df) == [(1, "on_drop", 0, 1), (2, "control", 1, 0)]
