"""Vectorized banded edit distance for batches of sequence pairs."""

from typing import NamedTuple

import numpy as np

MAX_CELLS_PER_BATCH = 1 << 18
UNREACHED = -(1 << 40)


class SequenceSlices(NamedTuple):
    """Sequences stored as slices of one flat array."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def max_allowed_edits(max_lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit count that meets `min_similarity`, given each pair's max length."""
    return np.floor((1 - min_similarity) * max_lengths + 1e-9).astype(np.int64)


def edit_similarities(
    left: SequenceSlices, right: SequenceSlices, min_similarity: float
) -> np.ndarray:
    """Return `1 - edit distance / max length` for each pair, or 0 if below `min_similarity`."""
    max_lengths = np.maximum(np.maximum(left.lengths, right.lengths), 1)
    max_edits = max_allowed_edits(max_lengths, min_similarity)
    distances = edit_distances(left, right, max_edits)
    return np.where(distances <= max_edits, 1 - distances / max_lengths, 0.0)


def edit_distances(
    left: SequenceSlices, right: SequenceSlices, max_edits: np.ndarray
) -> np.ndarray:
    """Return the Levenshtein distance of each pair, capped at its `max_edits` plus one.

    The band of diagonals widens by one on either side for each edit, and only the furthest point
    reached on each is kept (Ukkonen 1985). The cost per pair is about length + distance^2.
    """
    distances = max_edits + 1
    target_diag = right.lengths - left.lengths
    active = np.flatnonzero(np.abs(target_diag) <= max_edits)
    frontier = np.zeros((len(active), 1), np.int64)
    edits = 0
    while len(active):
        diagonals = np.arange(-edits, edits + 1)
        diag_ends = np.minimum(
            left.lengths[active, None], right.lengths[active, None] - diagonals
        )
        frontier = np.minimum(frontier, diag_ends)
        frontier += _diagonal_match_lengths(left, right, active, frontier, diag_ends)

        target_pos = frontier[
            np.arange(len(active)), np.clip(target_diag[active] + edits, 0, 2 * edits)
        ]
        done = (np.abs(target_diag[active]) <= edits) & (
            target_pos == left.lengths[active]
        )
        distances[active[done]] = edits
        still_active = ~done & (max_edits[active] > edits)
        active = active[still_active]
        band = np.full((len(active), 2 * edits + 5), UNREACHED)
        band[:, 2:-2] = frontier[still_active]
        frontier = np.maximum(band[:, :-2], np.maximum(band[:, 1:-1], band[:, 2:]) + 1)
        edits += 1
    return distances


def approximate_prefix_lengths(
    left: SequenceSlices, right: SequenceSlices, max_edits: int
) -> np.ndarray:
    """Return the lengths of the longest approximately matching prefixes that end in equal values.

    The result is indexed by side, pair and number of allowed edits.
    """
    pairs = np.arange(len(left.starts))
    prefix_lengths = np.zeros((2, len(pairs), max_edits + 1), np.int64)
    frontier = np.zeros((len(pairs), 1), np.int64)
    for edits in range(max_edits + 1):
        diagonals = np.arange(-edits, edits + 1)
        diag_ends = np.minimum(
            left.lengths[:, None], right.lengths[:, None] - diagonals
        )
        match_lengths = _diagonal_match_lengths(left, right, pairs, frontier, diag_ends)
        frontier += match_lengths

        total_lengths = np.where(match_lengths > 0, 2 * frontier + diagonals, 0)
        best = total_lengths.argmax(axis=1)
        is_longer = total_lengths[pairs, best] > prefix_lengths[:, :, edits].sum(axis=0)
        lengths = np.stack(
            [frontier[pairs, best], frontier[pairs, best] + diagonals[best]]
        )
        prefix_lengths[:, is_longer, edits:] = lengths[:, is_longer, None]
        band = np.pad(frontier, ((0, 0), (2, 2)), constant_values=UNREACHED)
        frontier = np.maximum(band[:, :-2], np.maximum(band[:, 1:-1], band[:, 2:]) + 1)
    return prefix_lengths


def common_prefix_lengths(left: SequenceSlices, right: SequenceSlices) -> np.ndarray:
    """Return the longest common prefix length of each pair, comparing in growing strides."""
    limits = np.minimum(left.lengths, right.lengths)
    prefix_lengths = np.zeros(len(limits), np.int64)
    active = np.flatnonzero(limits > 0)
    active = active[
        left.values[left.starts[active]] == right.values[right.starts[active]]
    ]
    stride = 2
    while len(active):
        stride = min(4 * stride, MAX_CELLS_PER_BATCH // len(active) + 2)
        offsets = prefix_lengths[active, None] + np.arange(stride)
        left_values = left.values.take(left.starts[active, None] + offsets, mode="clip")
        equal = left_values == right.values.take(
            right.starts[active, None] + offsets, mode="clip"
        )
        match_lengths = np.where(equal.all(axis=1), stride, equal.argmin(axis=1))
        prefix_lengths[active] = np.minimum(
            prefix_lengths[active] + match_lengths, limits[active]
        )
        active = active[
            (match_lengths == stride) & (prefix_lengths[active] < limits[active])
        ]
    return prefix_lengths


def _diagonal_match_lengths(
    left: SequenceSlices,
    right: SequenceSlices,
    pairs: np.ndarray,
    frontier: np.ndarray,
    diag_ends: np.ndarray,
) -> np.ndarray:
    """Count consecutive matches from `frontier` up to `diag_ends` on each diagonal of each pair.

    Nearly all diagonals mismatch immediately, so only those whose next values match are extended.
    """
    width = frontier.shape[1]
    left_pos = (left.starts[pairs, None] + frontier).ravel()
    right_pos = (
        right.starts[pairs, None] + frontier + (np.arange(width) - width // 2)
    ).ravel()
    match_lengths = np.zeros(frontier.size, np.int32)
    if len(left.values) and len(right.values):
        equal = left.values.take(left_pos, mode="clip") == right.values.take(
            right_pos, mode="clip"
        )
        active = np.flatnonzero(equal)
        remaining = diag_ends.take(active) - frontier.take(active)
        match_lengths[active] = common_prefix_lengths(
            SequenceSlices(left.values, left_pos[active], remaining),
            SequenceSlices(right.values, right_pos[active], remaining),
        )
    return match_lengths.reshape(frontier.shape)
