"""Materialize DataFrames in shared storage to truncate lineage and survive executor loss."""

import math
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from feedgauge.operators.reshape import union_by_name
from feedgauge.session import defaults, resolve_output_dir, get_shared_dir
from feedgauge.sources.folders import Folder

# Once a table is written, its upstream shuffle files are no longer needed.
DROP_SHUFFLE_FILES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Shuffles up to this size are not worth splitting into multiple passes.
MIN_PASS_BYTES = 64 << 20

Materializer = Callable[[DataFrame], DataFrame]


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames to scratch files, deleted on a clean exit."""
    with Folder(spark, get_shared_dir(spark)).scratch() as folder:
        yield lambda rows: _written(rows, f"{folder.path}/{uuid.uuid4().hex}")


def persist_result(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame that a lazy result still depends on after workspace cleanup."""
    return _written(rows, resolve_output_dir(rows.sparkSession, None))


def choose_pass_count(shuffle_bytes: float, budget_bytes: float) -> int:
    """Return the number of passes needed to shuffle within a per-pass budget of `budget_bytes`."""
    return max(math.ceil(shuffle_bytes / max(budget_bytes, MIN_PASS_BYTES)), 1)


def run_in_passes(
    num_passes: int, part: Callable[[int], DataFrame], store: Materializer
) -> DataFrame:
    """Materialize and union all passes, cleaning up each one's shuffle files before the next."""
    return union_by_name([store(part(pass_index)) for pass_index in range(num_passes)])


def _written(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with defaults(spark, DROP_SHUFFLE_FILES):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)
