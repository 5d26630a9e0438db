"""Test published report outputs in addition to the panel each job returns."""

from datetime import date

import pytest

from feedgauge.plans.profiling import audience, posts, quality
from feedgauge.plans.profiling import sql as profiling_sql
from feedgauge.plans.reports import kpis, product
from feedgauge.plans.reports import sql as reports_sql
from feedgauge.plans.retention import drop
from feedgauge.plans.retention import sql as retention_sql
from feedgauge.sources.logs import read_feed
from feedgauge.sources.reports import read_panel
from feedgauge.timeline import DROP_DAY, TODAY
from tests.compare import assert_results_equal, run_sql, to_tuples
from tests.logs import like, view

PANELS = {
    (product.product_report, "product", TODAY): {
        "engagement": reports_sql.PRODUCT_REPORT_SQL,
        "shared_by_os": reports_sql.SHARED_DAU_BY_OS_SQL,
        "lifecycle": retention_sql.WEEKLY_LIFECYCLE_SQL,
        "ages": reports_sql.AGE_PROFILE_BY_PRODUCT_SQL,
    },
    (audience.audience_composition_report, "audience", TODAY): {
        "places": profiling_sql.TOP_GEOGRAPHIES_SQL,
        "ages": profiling_sql.AGE_DENSITY_BY_SOURCE_SQL,
    },
    (quality.feed_quality_audit, "feed_quality", TODAY): {
        "duplicates": profiling_sql.DUPLICATE_ACTION_KEYS_SQL,
    },
    (drop.dau_drop_diagnosis, "drop_diagnosis", DROP_DAY): {
        "activity": retention_sql.DROP_GROUP_ACTIVITY_SQL,
        "cities": retention_sql.DROP_CITY_DELTA_SQL,
    },
}


@pytest.mark.parametrize("edition", PANELS, ids=lambda edition: edition[1])
def test_panel_writes_are_idempotent(spark, sample_dir, output_dir, edition):
    job, report, report_date = edition
    for _ in range(2):
        job(spark, sample_dir, output_dir=output_dir)
    for panel, query in PANELS[edition].items():
        panel_df = read_panel(spark, output_dir, report, report_date, panel)
        assert_results_equal(panel_df, run_sql(sample_dir, query))


def test_ctr_is_rounded_half_to_even(spark, logs):
    counts = {"2023-07-28": (1, 800), "2023-07-29": (3, 800), "2023-07-30": (107, 4000)}
    for day, (likes, views) in (counts | {"2023-07-31": (1, 0)}).items():
        logs.feed(*[like(1, day)] * likes, *[view(None, day)] * views)
    daily_rows = to_tuples(kpis.daily_kpis(read_feed(spark, logs.path)))
    assert [ctr for *_, ctr in daily_rows] == [0.12, 0.38, 2.68, None]


@pytest.mark.parametrize(
    ("day_offset", "day", "values"),
    [
        (0, "2023-07-31", ["missing"] * 4),
        (1, "2023-07-30", ["2", "1", "3", "33.33"]),
        (2, "2023-07-29", ["1", "1", "0", "n/a"]),
    ],
)
def test_text_report_distinguishes_missing_day_from_zero_views(
    spark, logs, output_dir, day_offset, day, values
):
    logs.feed(
        like(1, "2023-07-29"), like(1, "2023-07-30"), *[view(2, "2023-07-30")] * 3
    )
    kpis.daily_kpi_report(
        spark, logs.path, day_offset=day_offset, output_dir=output_dir
    )
    ((_, text),) = to_tuples(read_panel(spark, output_dir, "daily_kpis", TODAY, "text"))
    labels = ["AU", "likes", "views", "CTR (%)"]
    expected_lines = [f"{label:8} {value}" for label, value in zip(labels, values)]
    assert text.splitlines() == [f"Feed metrics for {day}", *expected_lines]


def test_snapshot_flags_duplicate_and_missing_days(spark, logs):
    logs.feed(view(1, "2023-07-01"), view(1, "2023-07-02"))
    daily_df = kpis.daily_kpis(read_feed(spark, logs.path))
    snapshot_dates = [date(2023, 7, day) for day in (1, 2, 3)]
    snapshot_df = kpis.build_snapshot(
        daily_df.union(daily_df.filter("day = '2023-07-02'")), snapshot_dates
    )
    assert to_tuples(snapshot_df.filter("metric = 'views'")) == [
        (snapshot_dates[0], "views", 1.0, "ok"),
        (snapshot_dates[1], "views", None, "duplicate"),
        (snapshot_dates[2], "views", None, "missing"),
    ]


def test_posts_are_sorted_by_views_then_likes_descending(spark, sample_dir):
    report_df = posts.post_interaction_report(spark, sample_dir)
    sort_keys = [(row.views, row.likes) for row in report_df.collect()]
    assert sort_keys == sorted(sort_keys, reverse=True)
