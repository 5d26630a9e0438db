"""Shuffle large numbers of small records as packed binary blocks, one Spark row per block."""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from feedgauge.llm.batches import binary_array, byte_view, run_starts

PACKED_PARTITION_SCHEMA = "part int, turn int, records binary"
TARGET_PARTITION_BYTES = 8 << 20
PARTITIONS_PER_TASK = 4

PhasedRecords = Iterator[tuple[int, np.ndarray]]


def choose_partition_count(spark: SparkSession, total_bytes: float) -> int:
    """Return a partition count high enough to use every core and fit each partition in memory."""
    return max(
        int(total_bytes // TARGET_PARTITION_BYTES),
        PARTITIONS_PER_TASK * spark.sparkContext.defaultParallelism,
    )


def partition_records(
    records: np.ndarray, hashes: np.ndarray, num_partitions: int, phase: int = 0
) -> pa.RecordBatch:
    """Hash-partition the records and return one packed row per non-empty partition."""
    partition_ids = ((hashes >> 32) * num_partitions >> 32).astype(
        np.min_scalar_type(num_partitions)
    )
    order = np.argsort(partition_ids, kind="stable")
    starts = run_starts(partition_ids[order])
    columns = {
        "part": partition_ids[order[starts]].astype(np.int32),
        "turn": np.full(len(starts), phase, np.int32),
        "records": pack_records(records.take(order), np.append(starts, len(order))),
    }
    return pa.record_batch(columns)


def map_record_partitions(
    packed_df: DataFrame,
    num_partitions: int,
    dtype: np.dtype,
    func: Callable[[PhasedRecords], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Shuffle packed rows and stream each partition's records through `func` in phase order."""

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in filter(len, batches):
            partition_ids = batch["part"].to_numpy()
            phases = batch["turn"].to_numpy()
            records, offsets = unpack_records(batch["records"], dtype)
            boundaries = [*run_starts(partition_ids, phases), len(batch)]
            for lo, hi in zip(boundaries, boundaries[1:]):
                yield partition_ids[lo], phases[lo], records[offsets[lo] : offsets[hi]]

    def process_partitions(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, blocks in groupby(unpack_batches(batches), lambda block: block[0]):
            yield from func(block[1:] for block in blocks)

    shuffled_df = packed_df.repartition(num_partitions // PARTITIONS_PER_TASK, "part")
    return shuffled_df.sortWithinPartitions("part", "turn").mapInArrow(
        process_partitions, schema
    )


def make_records(dtype: np.dtype, count: int, **fields: object) -> np.ndarray:
    """Create a structured array with the given fields set and all other fields zeroed."""
    records = np.zeros(count, dtype)
    for name, values in fields.items():
        records[name] = values
    return records


def concat_records(arrays: list[np.ndarray]) -> np.ndarray:
    """Concatenate structured arrays by copying raw bytes instead of individual fields."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )


def pack_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the records between each pair of consecutive `offsets` into one binary value."""
    return binary_array(records.view(np.uint8), offsets * records.itemsize)


def unpack_records(values: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of records and its row offsets."""
    data, offsets = byte_view(values)
    return data.view(dtype), offsets // dtype.itemsize
