"""Detect which days of a log have changed since they were last loaded into a table.

Logs are append-only, so a day with the same row count is unchanged. Counting reads only the
`time` column and shuffles one row per day and task.
"""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame

from feedgauge.functions.times import utc_day
from feedgauge.sources.folders import Folder
from feedgauge.sources.tables import ParquetTable

Day = date | None


class RowCountLedger:
    """A log's daily row counts as of its last load into `table`."""

    def __init__(self, table: ParquetTable, name: str = "_rows_per_day") -> None:
        self._folder = Folder(table.spark, table.path)
        self._name = name

    def taken_in(self, days: Sequence[Day]) -> list[Day]:
        """Return the subset of `days` with a recorded load."""
        stored_counts = self._read()
        return [day for day in days if str(day) in stored_counts]

    @contextmanager
    def changed_days(
        self, log: DataFrame, still_open: Day = None
    ) -> Iterator[list[Day]]:
        """Yield the new or changed days to load. `None` represents rows with a null `time`.

        Counts are committed only if the `with` block succeeds, so it must be idempotent. The
        count for the `still_open` day is never committed.
        """
        stored_counts = self._read()
        counts = dict(log.groupBy(utc_day()).count().collect())
        days = [
            day for day, count in counts.items() if stored_counts.get(str(day)) != count
        ]
        yield days
        updates = {
            str(day): counts[day] for day in days if not still_open or day != still_open
        }
        if updates:
            self._folder.write_note(
                self._name, json.dumps(stored_counts | updates, sort_keys=True)
            )

    def _read(self) -> dict[str, int]:
        return json.loads(self._folder.read_note(self._name) or "{}")
