"""Multi-string Burrows-Wheeler transforms (BWTs), merged by interleave refinement."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from feedgauge.llm.batches import lengths_to_offsets


class BurrowsWheelerTransform(NamedTuple):
    """The preceding symbol and start position of each suffix, in sorted suffix order.

    The strings are concatenated, each followed by a terminator whose position is in `ends`.
    Terminators sort first and never compare equal, so no common prefix crosses a string boundary.
    """

    previous: np.ndarray
    positions: np.ndarray
    ends: np.ndarray

    def symbols(self) -> np.ndarray:
        """Reconstruct the original concatenated strings."""
        symbols = np.empty_like(self.previous)
        symbols[self.positions - 1] = self.previous
        return symbols

    def opens_string(self) -> np.ndarray:
        """Return a mask of the suffixes that start a string, i.e. follow a terminator."""
        is_end = np.zeros(len(self.positions), bool)
        is_end[self.ends] = True
        return is_end[self.positions - 1]


def compute_bwt(symbols: np.ndarray, ends: np.ndarray) -> BurrowsWheelerTransform:
    """Compute the BWT of one shard, sorting its suffixes by prefix doubling."""
    size = len(symbols)
    ranks = np.unique(symbols, return_inverse=True)[1] + len(ends)
    ranks[ends] = np.arange(len(ends))
    prefix_length = 1
    while True:
        keys = ranks * (2 * size)
        keys[:-prefix_length] += ranks[prefix_length:]
        suffix_array = np.argsort(keys)
        ranks[suffix_array] = lengths_to_offsets(np.diff(keys[suffix_array]) != 0)
        if ranks[suffix_array[-1]] == size - 1:
            return BurrowsWheelerTransform(
                symbols[suffix_array - 1], suffix_array, ends
            )
        prefix_length *= 2


def merge(
    shards: Sequence[BurrowsWheelerTransform], depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Interleave the shards' rows in the order of their suffixes' first `depth` symbols.

    Returns the merged order as indices into the concatenated shards, and the longest common prefix
    (LCP) length of each row with the previous one, capped at `depth`. No suffixes are compared. If
    the interleave is sorted on h symbols, applying the LF mapping sorts it on h + 1 (Holt and
    McMillan 2014), and rows separated in that pass have an LCP of exactly h (Egidi and Manzini
    2017). Only blocks split in the previous pass can split others, so the rest are skipped.
    """
    previous = np.concatenate([shard.previous for shard in shards])
    codes = np.unique(previous, return_inverse=True)[1] + 1
    codes[np.concatenate([shard.opens_string() for shard in shards])] = 0
    bounds = lengths_to_offsets(np.array([len(shard.positions) for shard in shards]))
    lf_mapping = _invert_permutation(
        np.concatenate(
            [lo + _stable_argsort(codes[lo:hi]) for lo, hi in zip(bounds, bounds[1:])]
        )
    )

    symbol_order = _stable_argsort(codes)
    interleave = lf_mapping[symbol_order]
    first_codes = codes[symbol_order]
    row_to_slot = _invert_permutation(interleave)
    lcp = np.where((np.diff(first_codes, prepend=0) == 0) & (first_codes > 0), depth, 0)
    active = np.arange(len(codes))
    for prefix_length in range(1, depth):
        rows = interleave[active]
        source_blocks = np.cumsum(lcp[active] < prefix_length)
        row_codes = codes[rows]
        symbol_order = _stable_argsort(row_codes)[np.count_nonzero(row_codes == 0) :]
        mapped_rows = lf_mapping[rows[symbol_order]]
        slots = np.sort(row_to_slot[mapped_rows])
        interleave[slots], row_to_slot[mapped_rows] = mapped_rows, slots

        is_block_start = lcp[slots] < prefix_length
        is_new_boundary = ~is_block_start & (
            np.diff(source_blocks[symbol_order], prepend=0) != 0
        )
        lcp[slots[is_new_boundary]] = prefix_length
        target_blocks = np.cumsum(is_block_start)
        was_split = np.zeros(len(slots) + 1, bool)
        was_split[target_blocks[is_new_boundary]] = True
        active = slots[was_split[target_blocks]]
    return interleave, lcp


def _stable_argsort(codes: np.ndarray) -> np.ndarray:
    return np.sort(codes << 32 | np.arange(len(codes))) & 0xFFFFFFFF


def _invert_permutation(permutation: np.ndarray) -> np.ndarray:
    inverse = np.empty_like(permutation)
    inverse[permutation] = np.arange(len(permutation))
    return inverse
