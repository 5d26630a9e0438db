"""Builders for small test input tables. All users, locations and actions are synthetic."""

import os
import random
import time as clock
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from feedgauge.sources.schemas import FEED_FIELDS, SCHEMAS
from feedgauge.timeline import as_utc

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
DEFAULT_PROFILE = {"gender": 1, "age": 30, "os": "iOS", "source": "ads"}


def arrow_schema(ddl: str) -> pa.Schema:
    fields = (field.split() for field in ddl.split(", "))
    return pa.schema((name, ARROW_TYPES[data_type]) for name, data_type in fields)


def parse_utc(moment: str | datetime | None) -> datetime | None:
    """Parse an ISO 8601 string into a UTC datetime; return other values unchanged."""
    return as_utc(datetime.fromisoformat(moment)) if isinstance(moment, str) else moment


def view(user_id: int | None, moment: str | datetime | None, **changes) -> dict:
    location = {"country": "Germany", "city": "Aldorf"}
    row = {
        "user_id": user_id,
        "post_id": 1,
        "action": "view",
        "time": parse_utc(moment),
        "exp_group": 1,
    }
    return row | DEFAULT_PROFILE | location | changes


def like(user_id: int | None, moment: str | datetime | None, **changes) -> dict:
    return view(user_id, moment, action="like", **changes)


def make_ab_user_actions(
    user_id: int, group: int | None, likes: int, views: int, **changes
) -> list[dict]:
    """Build a user's actions in one arm, all timestamped at the last second of the A/B test."""
    builders = [like] * likes + [view] * views
    return [
        build(user_id, "2023-07-06 23:59:59", exp_group=group, **changes)
        for build in builders
    ]


def message(user_id: int | None, receiver_id: int | None, moment, **changes) -> dict:
    return (
        {"user_id": user_id, "receiver_id": receiver_id, "time": parse_utc(moment)}
        | DEFAULT_PROFILE
        | changes
    )


def make_late_action(receipt_id: int, action: dict) -> dict:
    return {
        "receipt_id": receipt_id,
        "arrived_at": parse_utc("2023-08-01 20:00"),
    } | action


class LogDirectory:
    """A data directory with one subdirectory per table. Each `add` writes a new Parquet file."""

    def __init__(self, base_dir: Path) -> None:
        self.path = str(base_dir)
        self._files = 0
        self._started = clock.time()
        for table in SCHEMAS:
            (base_dir / f"{table}.parquet").mkdir(parents=True)
            self.add(table, [])

    def add(self, table: str, rows: Iterable[dict]) -> None:
        self._files += 1
        file_path = f"{self.path}/{table}.parquet/part-{self._files:04}.parquet"
        pq.write_table(
            pa.Table.from_pylist(list(rows), arrow_schema(SCHEMAS[table])), file_path
        )
        # The streaming file source processes files in modification time order.
        os.utime(file_path, (self._started + self._files,) * 2)

    def feed(self, *rows: dict) -> None:
        self.add("feed_actions", rows)

    def messages(self, *rows: dict) -> None:
        self.add("message_actions", rows)

    def late_feed(self, *rows: dict) -> None:
        self.add("feed_late_actions", rows)


class MessyRowGenerator:
    """Generates random rows with nulls, edge-case text, extreme IDs, outlier dates and one hot user."""

    USERS = [0, -7, 2**63 - 1, -(2**63), 7_000_000_000_001, *range(1, 140)]
    VALUES = {
        "gender": [0, 1],
        "age": [0, 16, 17, 25, 26, 30, 31, 49, 50, 55, 56, 60, 61, 123],
        "country": ["Germany", "Germany", "germany", "Sérane", ""],
        "city": ["Aldorf", "Birkau", "Birkau ", "Olmütz", "Olmütz", "Ｚell", "🏔", ""],
        "os": ["iOS", "Android", "ios", "", "missing_value"],
        "source": ["ads", "ads", "organic", "organic", "Ads", ""],
        "exp_group": [0, 1, 1, 2, 2, 3, 4],
    }

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.profiles = {user_id: self._profile() for user_id in self.USERS}
        first_day_offsets = [0, 0, 5, 20, 30, 39, 43, 43, 50, 50, 57, 59, 60]
        self.first_days = {
            user_id: self.random.choice(first_day_offsets) for user_id in self.USERS
        } | {1: 0}

    def action(self) -> dict:
        rng = self.random
        user_id = 1 if rng.random() < 1 / 3 else rng.choice(self.USERS)
        row = {
            "user_id": user_id,
            "post_id": int(rng.paretovariate(0.7)),
            "action": rng.choice(
                ["view"] * 9 + ["like"] * 3 + ["View", "like ", "share", ""]
            ),
            "time": self._time(user_id),
            **(self.profiles[user_id] if rng.random() < 0.9 else self._profile()),
        }
        return {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }

    def message(self) -> dict:
        return self.action() | {
            "receiver_id": self.random.choice([None, 1, 999, *self.USERS[:20]])
        }

    def export_line(self) -> str:
        row = self.action()
        row["time"] = row["time"] and f"{row['time']:%Y-%m-%d %H:%M:%S}"
        line = "\t".join(
            r"\N" if row[name] is None else str(row[name]) for name in FEED_FIELDS
        )
        # Deliberately corrupt one character in about half of the lines.
        if self.random.random() < 0.5:
            position = self.random.randrange(len(line))
            line = (
                line[:position] + self.random.choice("\t9-x .") + line[position + 1 :]
            )
        return line

    def _profile(self) -> dict:
        return {
            name: self.random.choice(values) for name, values in self.VALUES.items()
        }

    def _time(self, user_id: int) -> datetime:
        if self.random.random() < 0.002:
            return parse_utc(
                self.random.choice(["1999-12-31 23:59:59", "2023-05-23 12:00"])
            )
        # Many timestamps fall on a bucket's first or last second, and some after the current time.
        slot = self.random.randrange(self.first_days[user_id] * 96, 71 * 96)
        seconds = self.random.choice([0, 899, self.random.randrange(900)])
        return parse_utc("2023-05-24") + timedelta(seconds=900 * slot + seconds)


def generate_messy_logs(base_dir: Path, seed: int = 1) -> LogDirectory:
    """Populate all tables using `MessyRowGenerator`, with multiple files and duplicates per log."""
    logs = LogDirectory(base_dir)
    generator = MessyRowGenerator(seed)
    for _ in range(2):
        actions = [generator.action() for _ in range(6000)]
        logs.feed(*actions, *actions[:300], *actions[:30])
        messages = [generator.message() for _ in range(2000)]
        logs.messages(*messages, *messages[:100])
    late_actions = [
        make_late_action(receipt_id, generator.action()) for receipt_id in range(300)
    ]
    logs.late_feed(
        *late_actions,
        *late_actions[:40],
        make_late_action(300, view(555, "2023-07-30 03:00")),
    )
    lines = [None, "", *(generator.export_line() for _ in range(1500))]
    logs.add(
        "feed_export_lines",
        (
            {
                "line_id": line_id,
                "file_name": f"feed_{line_id % 3}.tsv",
                "raw_line": line,
            }
            for line_id, line in enumerate(lines)
        ),
    )

    june, july, august = (date(2023, month, 1) for month in (6, 7, 8))
    fields = ("start_day", "end_day", "control_group", "target_group", "city")
    calendar = [
        (july, None, 1, 2, "Aldorf"),
        (june, july, 2, 2, "Aldorf"),
        (july, july, 0, 9, "Nowhere"),
        (august, None, 0, 1, "Birkau"),
        (july, june, 1, 3, "Olmütz"),
        (june, None, 9, 1, "Olmütz"),
    ]
    for table, id_column in [
        ("experiments", "experiment_id"),
        ("campaigns", "campaign_id"),
    ]:
        logs.add(
            table,
            (dict(zip(fields, row)) | {id_column: n} for n, row in enumerate(calendar)),
        )
    return logs
