"""Tests for CLI help output, option parsing and end-to-end job execution."""

from datetime import UTC, date, datetime

import pytest

from feedgauge import cli
from feedgauge.plans.experiments.units import Experiment
from feedgauge.registry import discover_jobs
from feedgauge.timeline import Period
from tests.compare import to_tuples
from tests.logs import view

JULY = Period(date(2023, 7, 1), date(2023, 7, 31))


def test_every_job_has_help_text(capsys):
    parser = cli.build_parser()
    for job_name in discover_jobs():
        assert job_name in parser.format_help()
        with pytest.raises(SystemExit):
            parser.parse_args([job_name, "--help"])
        assert "data_dir" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("command", "value"),
    [
        ("activity_rollup_backfill --period ..2023-07-31", Period(last=JULY.last)),
        ("arm_summary --experiment 0:3@2023-07-01..2023-07-31", Experiment(JULY, 0, 3)),
        ("linearized_likes --pairs 0:3 1:4", [(0, 3), (1, 4)]),
        ("feed_slots --now 2023-07-01T09:30", datetime(2023, 7, 1, 9, 30)),
        ('anomaly_alert_check --coefficients {"likes":0.8}', {"likes": 0.8}),
        ("anomaly_alert_check --count-silence", True),
        ("drop_city_delta --day-after 2023-07-01", JULY.first),
    ],
)
def test_options_are_parsed_by_type(command, value):
    job_name, option, *raw_values = command.split()
    args = cli.build_parser().parse_args([job_name, "data", option, *raw_values])
    assert getattr(args, option[2:].replace("-", "_")) == value


def test_now_option_defaults_to_current_time():
    before = datetime.now(UTC).replace(microsecond=0)
    assert (
        before
        <= cli.build_parser().parse_args(["feed_slots", "data"]).now
        <= datetime.now(UTC)
    )


def test_runs_job_and_saves_result(spark, logs, output_dir, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    logs.feed(view(1, "2024-02-28"), view(1, "2024-02-29"))
    cli.main(
        ["daily_activity", logs.path, "--today", "2024-02-29", "--save", output_dir]
    )
    assert to_tuples(spark.read.parquet(output_dir)) == [(date(2024, 2, 28), 1, 1)]
