"""Simulate random splits of real users into two arms, with a synthetic lift in target-arm likes.

Users with the same likes and views are grouped into a cell and sampled together. Each task
simulates a batch of iterations for one CTR range and returns only aggregates. A cell's draws are
deterministic given the seed, so every range it overlaps generates the same draws and filters them
to its own bounds.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedgauge.operators.partitioning import repartition_across_cores
from feedgauge.operators.significance import ARMS, CONTROL, TARGET

ITERATIONS_PER_TASK = 250
CELLS_PER_RANGE = 2000

# Cap a user's extra likes at their mean plus TAIL standard deviations and a margin of TAIL likes.
TAIL = 8

MOMENTS = (
    "n",
    "ctr",
    "ctr_ctr",
    "likes",
    "views",
    "likes_likes",
    "likes_views",
    "views_views",
)
SUMS = (*(f"{moment}_{arm}" for arm in ARMS for moment in MOMENTS), "wins", "ties")


def simulate_splits(
    cells: DataFrame, lifts_pct: Sequence[int], iterations: int, seed: int
) -> DataFrame:
    """Compute `SUMS` per `lift_pct` and `iteration` from cells of `likes`, `views` and `count`.

    Each user is assigned to either arm with equal probability, and each like in the target arm is
    doubled with probability `lift_pct` / 100. `wins` is the target arm's Mann-Whitney U: the number
    of pairs in which the target user has the higher CTR, counting ties as half. `ties` is the tie
    correction term, the sum of t^3 - t over groups of t equal CTRs.
    """
    ctr = F.col("likes") / F.col("views")
    n_ranges = math.ceil(cells.count() / CELLS_PER_RANGE)
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    edges = (
        cells.agg(F.percentile_approx(ctr, quantiles)).first()[0] if quantiles else []
    )

    def get_range_id(value: Column) -> Column:
        return F.size(
            F.filter(F.lit(edges).cast("array<double>"), lambda edge: edge <= value)
        )

    def simulate_batch(key: tuple, cells_pdf: pd.DataFrame) -> pd.DataFrame:
        lift_pct, batch_start, range_id = map(int, key)
        batch_size = min(ITERATIONS_PER_TASK, iterations - batch_start)
        outcomes = np.hstack(
            [
                _simulate_cell_outcomes(cell, lift_pct / 100, batch_size)
                for cell in cells_pdf.itertuples()
            ]
        )
        in_range = (
            np.searchsorted(edges, outcomes[2] / outcomes[3], "right") == range_id
        )
        sums = _aggregate_outcomes(*outcomes[:, in_range], batch_size)
        return sums.assign(
            lift_pct=lift_pct, iteration=batch_start + sums.index, part=range_id
        )

    mean = F.col("likes") * F.col("lift_pct") / 100
    max_extra_likes = F.when(
        mean > 0, F.least("likes", F.ceil(mean + TAIL * (F.sqrt(mean) + 1)))
    ).otherwise(0)
    keys = ["lift_pct", "first", "part"]
    tasks = (
        cells.withColumnRenamed("count", "users")
        .withColumn("lift_pct", F.explode(F.lit(list(lifts_pct))))
        .withColumn("most", max_extra_likes)
        .withColumn("highest", (F.col("likes") + F.col("most")) / F.col("views"))
        .withColumn(
            "part",
            F.explode(F.sequence(get_range_id(ctr), get_range_id(F.col("highest")))),
        )
        .withColumn(
            "first", F.explode(F.lit(list(range(0, iterations, ITERATIONS_PER_TASK))))
        )
        .withColumn("stream", F.xxhash64(F.lit(seed), "likes", "views", "first"))
    )
    schema = ", ".join(
        ["lift_pct int, iteration int, part int", *(f"{c} double" for c in SUMS)]
    )
    range_sums = (
        repartition_across_cores(tasks, keys)
        .groupBy(*keys)
        .applyInPandas(simulate_batch, schema)
    )

    range_window = Window.partitionBy("lift_pct", "iteration").orderBy("part")
    controls_below = F.sum("n_control").over(range_window) - F.col("n_control")
    return (
        range_sums.withColumn(
            "wins", F.col("wins") + F.col("n_target") * controls_below
        )
        .groupBy("lift_pct", "iteration")
        .agg(*(F.sum(name).alias(name) for name in SUMS))
    )


def _simulate_cell_outcomes(
    cell: tuple, lift_prob: float, iterations: int
) -> np.ndarray:
    """Simulate one cell, returning array columns of (iteration, is_target, likes, views, users)."""
    rng = np.random.default_rng(cell.stream % 2**64)
    steps = np.arange(iterations)
    n_target = rng.binomial(cell.users, 0.5, iterations)
    if not cell.most or lift_prob == 1:
        step = steps
        extra_likes = np.full(iterations, cell.most)
        users = n_target
    elif cell.users <= cell.most:
        step = np.repeat(steps, n_target)
        extra_likes = np.minimum(
            rng.binomial(cell.likes, lift_prob, len(step)), cell.most
        )
        users = np.ones_like(step)
    else:
        k = np.arange(cell.most)
        log_ratios = np.log((cell.likes - k) / (k + 1) * lift_prob / (1 - lift_prob))
        log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
        weights = np.exp(log_weights - log_weights.max())
        counts = rng.multinomial(n_target, weights / weights.sum())
        step, extra_likes = np.nonzero(counts)
        users = counts[step, extra_likes]
    outcomes = np.empty((5, iterations + len(step)), np.int64)
    outcomes[0], outcomes[4] = np.append(steps, step), np.append(
        cell.users - n_target, users
    )
    outcomes[1], outcomes[2], outcomes[3] = 0, cell.likes, cell.views
    outcomes[1, iterations:] = 1
    outcomes[2, iterations:] += extra_likes
    return outcomes[:, outcomes[4] > 0]


def _aggregate_outcomes(
    step: np.ndarray,
    is_target: np.ndarray,
    likes: np.ndarray,
    views: np.ndarray,
    users: np.ndarray,
    iterations: int,
) -> pd.DataFrame:
    values = {
        "n": 1.0,
        "ctr": likes / views,
        "likes": likes * 1.0,
        "views": views * 1.0,
    }
    weights = {CONTROL: users * (1.0 - is_target), TARGET: users * (1.0 * is_target)}
    sums = {
        f"{moment}_{arm}": np.bincount(
            step,
            weights[arm] * math.prod(values[name] for name in moment.split("_")),
            iterations,
        )
        for arm in ARMS
        for moment in MOMENTS
    }
    unique_ctrs, ctr_rank = np.unique(values["ctr"], return_inverse=True)
    group_keys, group_index = np.unique(
        step * len(unique_ctrs) + ctr_rank, return_inverse=True
    )
    group_iteration = group_keys // max(len(unique_ctrs), 1)
    n_control, n_target = (
        np.bincount(group_index, weights[arm]) for arm in (CONTROL, TARGET)
    )
    control_offsets = np.cumsum(sums["n_control"]) - sums["n_control"]
    controls_below = (
        np.cumsum(n_control) - n_control / 2 - control_offsets[group_iteration]
    )
    tie_counts = n_control + n_target
    sums["wins"] = np.bincount(group_iteration, n_target * controls_below, iterations)
    sums["ties"] = np.bincount(group_iteration, tie_counts**3 - tie_counts, iterations)
    return pd.DataFrame(sums, dtype=float)
