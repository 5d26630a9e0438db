"""Checks for all jobs: results match the reference SQL and physical plans scale to large logs."""

import importlib
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import dropwhile
from typing import NamedTuple

import pyarrow as pa
import pytest

from feedgauge.registry import discover_jobs
from tests.compare import assert_results_equal, run_sql, to_tuples
from tests.logs import LogDirectory, generate_messy_logs
from tests.plans import LOG_SCAN_PATTERN, PlanRecorder, trace_log_scan_paths

JOBS = discover_jobs()
BATCH_JOBS = [name for name in JOBS if not name.startswith("stream_")]
DATASETS = ["sample", "messy", "empty"]

# Randomised, approximate or iterative jobs, which have dedicated tests.
WITHOUT_SQL = {
    "aa_test_calibration",
    "aa_test_pvalues",
    "ab_test_scorecard",
    "bootstrap_comparison",
    "campaign_impact_bayesian",
    "churn_risk_scores",
    "ctr_mode_mixture",
    "ctr_sample_histograms",
    "daily_users_decomposition",
    "engagement_quantiles_approx",
    "experiment_power_simulation",
    "hourly_load_forecast",
    "hourly_users_decomposition",
    "poisson_bootstrap_ctr",
    "rolling_active_users_approx",
    "stream_active_users_approx",
    "user_day_posts_approx",
}

# Jobs that scan a log more than once, each time for different dates or columns. Jobs that
# maintain a ledger first compute per-day row counts.
EXPECTED_SCAN_COUNTS = {
    "activity_rollup_backfill": 2,
    "activity_rollup_late_merge": 3,
    "alert_baseline_update": 3,
    "campaign_cohort_quality": 2,
    "dashboard_extracts": 3,
    "dau_drop_diagnosis": 2,
    "drop_city_delta": 2,
    "drop_group_activity": 2,
    "drop_user_groups": 2,
    "feed_quality_audit": 2,
    "hour_of_day_profile": 2,
    "operational_dashboard": 2,
    "rollup_catalog_table": 2,
    "slot_metrics_refresh": 3,
    "user_first_seen_merge": 2,
}


class JobRun(NamedTuple):
    result: pa.Table
    plans: list[str]


@pytest.fixture(scope="module")
def data_dirs(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "messy": generate_messy_logs(tmp_path_factory.mktemp("messy")).path,
        "empty": LogDirectory(tmp_path_factory.mktemp("empty")).path,
    }


@pytest.fixture(scope="module")
def run(spark, data_dirs, request):
    """Run the jobs required by the selected tests concurrently, once per job and dataset."""
    selected_params = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    run_keys = dict.fromkeys(
        (params["name"], params.get("data", "sample")) for params in selected_params
    )
    recorder = PlanRecorder()

    def run_job(name, dataset):
        recorder.plans = []
        return JobRun(
            recorder.note(JOBS[name](spark, data_dirs[dataset])).toArrow(),
            recorder.plans,
        )

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        recorder.install(monkeypatch)
        futures = {key: pool.submit(run_job, *key) for key in run_keys}
        yield lambda name, dataset: futures[name, dataset].result()
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", sorted(JOBS.keys() - WITHOUT_SQL))
def test_job_matches_reference_sql(run, data_dirs, name, data):
    sql_module = importlib.import_module("..sql", JOBS[name].__module__)
    expected = run_sql(data_dirs[data], getattr(sql_module, f"{name.upper()}_SQL"))
    assert expected.num_rows or data != "sample"
    assert_results_equal(run(name, data).result, expected)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("name", sorted(WITHOUT_SQL))
def test_job_without_sql_never_returns_nan(run, name, data):
    assert all(
        value == value for row in to_tuples(run(name, data).result) for value in row
    )


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_log_rows_are_aggregated_before_any_shuffle_or_sort(run, name):
    is_narrow_operator = re.compile(
        "Filter|Project|Union|Expand|BroadcastHashJoin"
    ).match
    for _, *operators in trace_log_scan_paths(run(name, "sample").plans):
        first_op, second_op, *_ = dropwhile(is_narrow_operator, operators)
        assert "Aggregate" in first_op or second_op.startswith("SortAggregate")
        assert "collect_" not in first_op


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plans_avoid_cartesian_products_nested_loop_joins_and_python_udfs(run, name):
    for plan in run(name, "sample").plans:
        assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_log_scan_count_is_bounded_and_time_filters_are_pushed_down(run, name):
    scan_paths = list(trace_log_scan_paths(run(name, "sample").plans))
    scan_counts = Counter(LOG_SCAN_PATTERN.match(scan)[1] for scan, *_ in scan_paths)
    assert scan_counts or name == "feed_export_load"
    assert max(scan_counts.values(), default=0) <= EXPECTED_SCAN_COUNTS.get(name, 1)
    for scan, parent, *_ in scan_paths:
        if parent.startswith("Filter") and re.search(r"\d{4}-\d\d-\d\d", parent):
            assert re.search(r"PushedFilters: .*Than\w*\(time,", scan)
