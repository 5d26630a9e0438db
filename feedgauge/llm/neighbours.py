"""Approximate nearest neighbour search using multiprobe p-stable LSH.

Vectors and probes are shuffled by bucket, and candidates are scored by exact distance within each
bucket. The top results from all hash tables are then merged for each query.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    repartition_without_coalescing,
    lengths_to_offsets,
    positions_in_runs,
    ranges,
    run_starts,
)
from feedgauge.llm.pstable import MAX_HASHES, PStableTables
from feedgauge.llm.workspace import Materializer, persist_result, workspace
from feedgauge.operators.partitioning import broadcast_if_small

EXHAUSTIVE_INDEX = PStableTables()

# Buckets larger than this are salted into cells, and probes are replicated to every cell.
VECTORS_PER_CELL = 512

# Hash slot width, as a multiple of the 90th percentile neighbour distance.
SLOT_WIDTH = 3.0

VECTORS_PER_BATCH = 256
MAX_BUFFERED_CANDIDATES = 200_000

Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    tables: int = 8,
    probes: int = 64,
    tuning_rows: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each query's approximate `k` nearest vectors: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs need `vec_id` and `embedding`. The score is the exact Euclidean distance in double
    precision, ties go to the smaller id, and a query never matches its own id. Every vector is
    indexed. The hash tables are tuned to be as selective as possible while still meeting the target
    `recall` on a sample of `tuning_rows` vectors. Queries whose probes find fewer than `k` vectors
    fall back to exact search.

    Rows are dropped if their id is null or their vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Only vectors of the same dimension are compared.
    """
    with workspace(vectors.sparkSession) as store:
        vectors, queries = store(_clean_vectors(vectors)), store(
            _clean_vectors(queries)
        )
        sample = vectors.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(tuning_rows)
        base_index = PStableTables(tables=tables, probes=probes, seed=seed)
        index = _tune_index(base_index, vectors, store(sample), k, recall, store)
        results = store(_search(vectors, queries, index, k, store))

        complete_ids = results.filter(F.col("rank") == k).select(
            F.col("query_id").alias("id")
        )
        incomplete_queries = store(queries.join(complete_ids, "id", "left_anti"))
        if not incomplete_queries.isEmpty():
            complete_results = results.join(
                complete_ids.toDF("query_id"), "query_id", "left_semi"
            )
            results = complete_results.unionByName(
                _search(vectors, incomplete_queries, EXHAUSTIVE_INDEX, k, store)
            )
        return persist_result(results).orderBy("query_id", "rank")


def exact_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """Compute the exact result that `nearest_neighbours` approximates, by blockwise brute force."""
    with workspace(vectors.sparkSession) as store:
        return persist_result(
            _search(
                store(_clean_vectors(vectors)),
                _clean_vectors(queries),
                EXHAUSTIVE_INDEX,
                k,
                store,
            )
        )


def _clean_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long").alias("id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    valid_vectors = vectors.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _tune_index(
    index: PStableTables,
    vectors: DataFrame,
    sample: DataFrame,
    k: int,
    recall: float,
    store: Materializer,
) -> PStableTables:
    """Fit the slot width of `index` and pick the largest hash count that meets `recall` on `sample`."""
    ground_truth = _search(vectors, sample, EXHAUSTIVE_INDEX, k, store).join(
        F.broadcast(sample.toDF("query_id", "query")), "query_id"
    )
    pairs = (
        vectors.toDF("vec_id", "vector")
        .join(F.broadcast(store(ground_truth)), "vec_id")
        .toArrow()
    )
    distances = pairs["score"].to_numpy()
    distances = distances[(distances > 0) & np.isfinite(distances)]
    if len(distances):
        index = replace(index, width=SLOT_WIDTH * float(np.quantile(distances, 0.9)))
    matrix_iters = [
        _iter_matrices(pairs[name].combine_chunks()) for name in ("query", "vector")
    ]
    matrix_pairs = [
        (queries, neighbours) for (_, queries), (_, neighbours) in zip(*matrix_iters)
    ]

    def count_hits(trial_index: PStableTables) -> int:
        return sum(
            (
                trial_index.probed_buckets(queries)
                == trial_index.home_buckets(neighbours)[..., None]
            )
            .any((1, 2))
            .sum()
            for queries, neighbours in matrix_pairs
        )

    lo, hi = 0, MAX_HASHES + 1
    while hi - lo > 1:
        num_hashes = (lo + hi) // 2
        if count_hits(replace(index, hashes=num_hashes)) >= recall * len(pairs):
            lo = num_hashes
        else:
            hi = num_hashes
    return replace(index, hashes=lo) if lo else EXHAUSTIVE_INDEX


def _search(
    vectors: DataFrame,
    queries: DataFrame,
    index: PStableTables,
    k: int,
    store: Materializer,
) -> DataFrame:
    entries = vectors.withColumn("bucket", _explode_buckets(index.home_buckets))
    probes = queries.withColumn("bucket", _explode_buckets(index.probed_buckets))
    cell_counts = entries.groupBy("bucket").agg(
        F.ceil(F.count("*") / VECTORS_PER_CELL).alias("cells")
    )
    hot_buckets = store(cell_counts.filter("cells > 1"))
    hot_buckets = broadcast_if_small(hot_buckets, hot_buckets.count())
    num_cells = F.coalesce("cells", F.lit(1))

    def assign_cells(df: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        salted = df.join(hot_buckets, "bucket", "left").withColumn("part", salt)
        cell = F.xxhash64("bucket", "part").alias("cell")
        return salted.select(cell, F.lit(is_probe).alias("is_probe"), "id", "vector")

    cell_rows = assign_cells(entries, F.pmod(F.xxhash64("id"), num_cells), False).union(
        assign_cells(probes, F.explode(F.sequence(F.lit(0), num_cells - 1)), True)
    )
    candidates = (
        repartition_without_coalescing(cell_rows, "cell")
        .sortWithinPartitions("cell", "is_probe")
        .mapInArrow(
            lambda batches: _rerank(batches, k),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    deduplicated = candidates.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = deduplicated.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def _explode_buckets(bucket_fn: Callable[[np.ndarray], np.ndarray]) -> Column:
    """Generate one row for each bucket that `bucket_fn` returns for `vector`."""

    def compute_buckets(vectors: pa.Array) -> pa.Array:
        bucket_lists = [None] * len(vectors)
        for row_indices, matrix in _iter_matrices(vectors):
            for row_index, buckets in zip(row_indices, bucket_fn(matrix)):
                bucket_lists[row_index] = buckets.ravel()
        return pa.array(bucket_lists, pa.list_(pa.int64()))

    return F.explode(F.arrow_udf(compute_buckets, "array<bigint>")("vector"))


def _flatten_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values, lengths_to_offsets(vectors.value_lengths().to_numpy())


def _iter_matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield `(row_indices, matrix)` for small batches of vectors with the same dimension."""
    values, offsets = _flatten_vectors(vectors)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        matching_indices = np.flatnonzero(lengths == length)
        for start in range(0, len(matching_indices), VECTORS_PER_BATCH):
            row_indices = matching_indices[start : start + VECTORS_PER_BATCH]
            yield row_indices, values[
                ranges(offsets[row_indices], lengths[row_indices])
            ].reshape(-1, length)


def _rerank(batches: Iterable[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Buffer each cell's vectors and stream its probes against them, keeping the top `k` per query."""
    column_names = ["query_id", "vec_id", "score"]
    current_cell = None
    buffered_ids = None
    buffered_vectors = None
    candidates: list[Candidates] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        ids = batch["id"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        values, offsets = _flatten_vectors(batch["vector"])
        chunk_ids = np.arange(len(batch)) // VECTORS_PER_BATCH
        bounds = [*run_starts(cells, is_probe, chunk_ids).tolist(), len(batch)]
        for lo, hi in zip(bounds, bounds[1:]):
            if is_probe[lo] and cells[lo] != current_cell:
                continue
            matrix = values[offsets[lo] : offsets[hi]].reshape(hi - lo, -1)
            if is_probe[lo]:
                candidates.append(
                    _score_nearest_candidates(
                        ids[lo:hi], matrix, buffered_ids, buffered_vectors, k
                    )
                )
            elif cells[lo] == current_cell:
                buffered_ids = np.append(buffered_ids, ids[lo:hi])
                buffered_vectors = np.vstack([buffered_vectors, matrix])
            else:
                current_cell = cells[lo]
                buffered_ids = ids[lo:hi]
                buffered_vectors = matrix
        if candidates:
            candidates = [_top_k(*map(np.concatenate, zip(*candidates)), k)]
            if len(candidates[0][0]) > MAX_BUFFERED_CANDIDATES:
                yield pa.record_batch(list(candidates.pop()), column_names)
    if candidates:
        yield pa.record_batch(list(candidates.pop()), column_names)


def _score_nearest_candidates(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> Candidates:
    """Prune pairs with a matrix product, allowing for rounding error, then compute exact distances."""
    is_candidate = query_ids[:, None] != ids
    if len(ids) > k + 1:
        sq_norms = (queries**2).sum(axis=1)[:, None] + (vectors**2).sum(axis=1)
        approx_sq_dists = sq_norms - 2 * queries @ vectors.T
        tolerance = 1e-10 * sq_norms
        is_candidate &= ~(
            approx_sq_dists - tolerance
            > np.partition(approx_sq_dists + tolerance, k, axis=1)[:, k, None]
        )
    query_indices, vector_indices = np.nonzero(is_candidate)
    scores = np.empty(len(query_indices))
    for start in range(0, len(query_indices), 16 * VECTORS_PER_BATCH):
        chunk = slice(start, start + 16 * VECTORS_PER_BATCH)
        scores[chunk] = np.sqrt(
            ((queries[query_indices[chunk]] - vectors[vector_indices[chunk]]) ** 2).sum(
                axis=1
            )
        )
    candidates = query_ids[query_indices], ids[vector_indices], scores
    return (
        _top_k(*candidates, k)
        if len(query_indices) > 2 * k * len(queries)
        else candidates
    )


def _top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> Candidates:
    """Return the `k` nearest distinct candidates for each query."""
    order = np.lexsort((ids, scores, query_ids))
    order = order[run_starts(query_ids[order], ids[order])]
    order = order[positions_in_runs(query_ids[order]) < k]
    return query_ids[order], ids[order], scores[order]
