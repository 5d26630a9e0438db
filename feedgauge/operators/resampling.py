"""Deterministic resampling.

Every random stream is seeded with a hash of the base seed and the keys it is drawn for, so
results do not depend on row order, partitioning or task retries.
"""

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.operators.partitioning import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    repartition_across_cores,
)
from feedgauge.operators.ranking import with_positions

CELLS_PER_PRODUCT = 64


def poisson_bootstrap(
    units_df: DataFrame,
    group_col: str,
    counter_cols: Sequence[str],
    replicates: int,
    seed: int,
) -> DataFrame:
    """Sum each counter per group and `replicate`, weighting each unit by a Poisson(1) draw.

    The weights of k units with identical counters sum to a single Poisson(k) draw, so the cost
    scales with the number of distinct counter values, which grows far more slowly than the number
    of units. `group_col` must be a string column, and the counters must be non-null integers.
    """
    weighted_cols = [f"weighted_{name}" for name in counter_cols]

    def compute_weighted_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for offset in range(0, len(batch), CELLS_PER_PRODUCT):
                chunk = batch.slice(offset, CELLS_PER_PRODUCT).to_pydict()
                # Use one RNG per aggregated row so that draws do not depend on row order.
                rngs_and_counts = zip(map(_make_rng, chunk["stream"]), chunk["count"])
                weights = np.stack(
                    [rng.poisson(count, replicates) for rng, count in rngs_and_counts]
                )
                values = np.array([chunk[name] for name in counter_cols])
                groups = np.array(chunk[group_col])
                for group in set(chunk[group_col]):
                    mask = groups == group
                    totals[group] = (
                        totals.get(group, 0) + values[:, mask] @ weights[mask]
                    )
        for group, weighted_sums in totals.items():
            labels = pa.array([group] * replicates, pa.string())
            columns = [labels, np.arange(replicates, dtype=np.int32), *weighted_sums]
            yield pa.record_batch(
                columns, names=[group_col, "replicate", *weighted_cols]
            )

    schema = ", ".join(
        [
            f"{group_col} string",
            "replicate int",
            *(f"{name} bigint" for name in weighted_cols),
        ]
    )
    return (
        repartition_across_cores(
            units_df.groupBy(group_col, *counter_cols).count(), counter_cols
        )
        .withColumn("stream", F.xxhash64(F.lit(seed), group_col, *counter_cols))
        .mapInArrow(compute_weighted_sums, schema)
        .groupBy(group_col, "replicate")
        .agg(*(F.sum(name).alias(name) for name in weighted_cols))
    )


def repeated_samples(
    units_df: DataFrame,
    group_col: str,
    key_col: str,
    sizes: Mapping[str, tuple[int, int]],
    iterations: int,
    seed: int,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Sample each group's units uniformly without replacement, once per `iteration`.

    `sizes` maps each value of `group_col` to (population size, sample size), and `key_col` must be
    unique within a group. Indices are sampled first and then joined to the indexed units, so the
    cost of an iteration does not grow with the population.
    """

    def sample_indices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = [
                _make_rng(row["stream"]).choice(*sizes[row[group_col]], replace=False)
                + group_offsets[row[group_col]]
                for row in batch.to_pylist()
            ]
            indices = pa.array(samples, pa.list_(pa.int64()))
            yield batch.select(["iteration"]).append_column("tickets", indices)

    # `ticket` is a global unit index across all groups, which makes the join key a single long.
    *offsets, unit_count = accumulate(
        (population for population, _ in sizes.values()), initial=0
    )
    group_offsets = dict(zip(sizes, offsets))
    global_idx = F.map_from_arrays(F.lit(list(sizes)), F.lit(offsets))[
        F.col(group_col)
    ] + F.col("position")
    indexed_df = with_positions(units_df, [group_col], key_col).withColumn(
        "ticket", global_idx
    )
    sampled_df = (
        units_df.sparkSession.range(iterations)
        .select(
            F.col("id").cast("int").alias("iteration"),
            F.explode(F.lit(list(sizes))).alias(group_col),
        )
        .withColumn("stream", F.xxhash64(F.lit(seed), group_col, "iteration"))
        .mapInArrow(sample_indices, "iteration int, tickets array<bigint>")
        .select("iteration", F.posexplode("tickets").alias("turn", "ticket"))
        .join(broadcast_if_small(indexed_df, unit_count, max_broadcast_rows), "ticket")
    )
    if unit_count > max_broadcast_rows:
        # Restore sample order after the shuffle join so floating-point sums are bit-reproducible.
        sampled_df = sampled_df.repartition("iteration").sortWithinPartitions(
            "iteration", "turn"
        )
    return sampled_df.select("iteration", *units_df.columns)


def _make_rng(stream: int) -> np.random.Generator:
    return np.random.default_rng(stream % 2**64)
