"""Helpers for recording and inspecting a job's physical plans."""

import re
import threading
from collections.abc import Iterator

import pytest
from pyspark.sql.classic.dataframe import DataFrame

LOG_SCAN_PATTERN = re.compile(r"FileScan parquet .*/(feed|message)_actions\.parquet")


class PlanRecorder(threading.local):
    """Records the physical plan of every DataFrame the current thread checkpoints or writes."""

    def __init__(self) -> None:
        self.plans: list[str] = []

    def note(self, df: DataFrame) -> DataFrame:
        self.plans.append(df._jdf.queryExecution().executedPlan().treeString())
        return df

    def install(self, monkeypatch: pytest.MonkeyPatch) -> None:
        checkpoint = DataFrame.checkpoint
        write = DataFrame.write.fget
        monkeypatch.setattr(
            DataFrame, "checkpoint", lambda df: checkpoint(self.note(df))
        )
        monkeypatch.setattr(
            DataFrame, "write", property(lambda df: write(self.note(df)))
        )


def trace_log_scan_paths(plans: list[str]) -> Iterator[list[str]]:
    """Yield the operator path from each log scan (inclusive) to the root of its plan."""
    for plan in plans:
        ancestors: list[tuple[int, str]] = []
        for line in plan.splitlines():
            operator = line.lstrip(" :+-")
            depth = len(line) - len(operator)
            ancestors = [
                *(node for node in ancestors if node[0] < depth),
                (depth, operator),
            ]
            if LOG_SCAN_PATTERN.match(operator):
                yield [name for _, name in reversed(ancestors)]
