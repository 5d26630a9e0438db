"""Helpers for explicit repartitioning and broadcast join hints."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_ROWS = 1_000_000


def repartition_across_cores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` across all cores, for small but compute-intensive groups.

    Spark would otherwise coalesce them into a single task based on their size in bytes.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def broadcast_if_small(
    df: DataFrame, row_count: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `max_rows`; otherwise return `df` as is."""
    return F.broadcast(df) if row_count <= max_rows else df
