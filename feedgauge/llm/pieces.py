"""Per-task steps of suffix-array deduplication.

A window is a substring of the minimum repeat length. Its anchor (minimizer) is the smallest hash
among its seeds, which are shorter substrings, so equal windows have equal anchors. A chunk is a
span of text whose windows all share the same anchor.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from feedgauge.llm.batches import (
    byte_view,
    iter_chunks,
    lengths_to_offsets,
    ranges,
    run_starts,
)
from feedgauge.llm.bwt import BurrowsWheelerTransform, merge, compute_bwt
from feedgauge.llm.rolling import sliding_minima, window_hashes

CHUNKS_SCHEMA = "array<struct<offset: int, size: int, anchor: bigint, recurs: boolean>>"
SHARD_SCHEMA = """bucket bigint, previous binary, positions binary,
    strings array<struct<digest: binary, weight: bigint, size: bigint, padding: bigint>>"""
REPEATS_SCHEMA = "digest binary, begin bigint, end bigint"


@dataclass(frozen=True)
class RepeatFinder:
    """Finds the windows of `length` bytes that occur more than once."""

    length: int

    @property
    def seed_lengths(self) -> tuple[int, ...]:
        """Seed lengths in ascending order, from short seeds (long chunks) to the full window."""
        return (
            self.length // 6,
            2 * self.length // 3,
            11 * self.length // 12,
            self.length,
        )

    @property
    def symbol_bytes(self) -> int:
        """Symbol width. Equal windows align at their anchors, so one suffix per symbol suffices."""
        return math.gcd(self.length, 8)

    def cut(self, texts: pa.Array, seed_length: int) -> pa.Array:
        """Split each text into chunks. `recurs` flags a chunk whose anchor repeats within it."""
        return pa.concat_arrays(
            [self._cut(texts[batch], seed_length) for batch in iter_chunks(texts)]
        )

    def transform_shard(self, chunks: pa.Table) -> pa.Table:
        """Return one row with the BWT of a shard's chunks, each padded to align its anchor."""
        data, offsets = byte_view(chunks["bytes"].combine_chunks())
        chunk_ids, padding = self._alignments(data, offsets)
        sizes = np.diff(offsets)[chunk_ids]
        string_offsets = self._string_bounds(sizes, padding)
        padded = np.zeros(string_offsets[-1] * self.symbol_bytes, np.uint8)
        target_indices = ranges(
            string_offsets[:-1] * self.symbol_bytes + padding, sizes
        )
        padded[target_indices] = data[ranges(offsets[chunk_ids], sizes)]
        bwt = compute_bwt(padded.view(f"<u{self.symbol_bytes}"), string_offsets[1:] - 1)

        metadata = [
            chunks[name].combine_chunks().take(chunk_ids)
            for name in ("digest", "weight")
        ]
        strings = pa.StructArray.from_arrays(
            [*metadata, sizes, padding], names=["digest", "weight", "size", "padding"]
        )
        return pa.table(
            {
                "bucket": chunks["bucket"][:1],
                "previous": [bwt.previous.tobytes()],
                "positions": [bwt.positions.astype(np.int32).tobytes()],
                "strings": pa.ListArray.from_arrays([0, len(strings)], strings),
            }
        )

    def merge_shards(self, shards: pa.Table) -> pa.Table:
        """Merge a bucket's BWTs and return each chunk's byte ranges covered by repeated windows.

        A window is a core of whole symbols plus one symbol's worth of bytes split across its two
        ends. The merge groups suffixes with equal cores into intervals, and the flanking bytes are
        then compared within each interval.
        """
        width = self.symbol_bytes
        core_length = self.length // width - 1
        transforms = list(self._read_transforms(shards.to_batches(1)))
        interleave, lcp = merge(transforms, core_length)

        strings = shards["strings"].combine_chunks().flatten()
        weights, sizes, padding = (
            strings.field(n).to_numpy() for n in ("weight", "size", "padding")
        )
        string_offsets = self._string_bounds(sizes, padding)
        window_counts = sizes - self.length + 1
        shard_offsets = lengths_to_offsets(
            np.array([len(bwt.positions) for bwt in transforms])
        )
        shard_positions = [
            offset + bwt.positions for offset, bwt in zip(shard_offsets, transforms)
        ]
        positions = np.concatenate(shard_positions)[interleave]
        string_ids = np.repeat(np.arange(len(strings)), np.diff(string_offsets))[
            positions
        ]
        interval_ids = np.cumsum(lcp < core_length)
        is_repeated = np.bincount(interval_ids, weights[string_ids])[interval_ids] > 1
        positions = positions[is_repeated]
        string_ids = string_ids[is_repeated]
        interval_ids = interval_ids[is_repeated]
        core_starts = (positions - string_offsets[string_ids]) * width - padding[
            string_ids
        ]

        symbols = np.concatenate([bwt.symbols() for bwt in transforms])
        mask_offsets = lengths_to_offsets(window_counts + 1)
        repeat_mask = np.zeros(mask_offsets[-1], bool)
        for prefix_len in range(width):
            rows = np.flatnonzero(
                (core_starts >= prefix_len)
                & (core_starts - prefix_len < window_counts[string_ids])
            )
            tail_mask = symbols.dtype.type(256 ** (width - prefix_len) - 1)
            flanking_bytes = (
                symbols[positions[rows] - 1] & ~tail_mask
                | symbols[positions[rows] + core_length] & tail_mask
            )
            rows = rows[
                _repeated_window_mask(
                    interval_ids[rows], flanking_bytes, weights[string_ids[rows]]
                )
            ]
            repeat_mask[
                mask_offsets[string_ids[rows]] + core_starts[rows] - prefix_len
            ] = True

        boundaries = np.flatnonzero(np.diff(repeat_mask, prepend=False))
        span_string_ids = np.searchsorted(mask_offsets, boundaries[0::2], "right") - 1
        return pa.table(
            {
                "digest": strings.field("digest").take(span_string_ids),
                "begin": boundaries[0::2] - mask_offsets[span_string_ids],
                "end": boundaries[1::2]
                - mask_offsets[span_string_ids]
                + self.length
                - 1,
            }
        )

    def _cut(self, texts: pa.Array, seed_length: int) -> pa.Array:
        data, offsets = byte_view(texts)
        seed_hashes = window_hashes(data, seed_length)
        max_windows = self.length - seed_length + 1
        anchors = sliding_minima(seed_hashes, max_windows)
        starts = np.union1d(run_starts(anchors), offsets[offsets < len(anchors)])
        text_ids = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(
            np.append(starts, len(data))[1:], offsets[text_ids + 1] - self.length + 1
        )

        # A seed falls in up to `max_windows` windows, so a longer run implies a repeating pattern.
        # Split such runs into chunks of that many windows so that most chunks are identical.
        chunk_counts = np.maximum(ends - starts + max_windows - 1, 0) // max_windows
        starts = np.repeat(starts, chunk_counts) + max_windows * ranges(
            np.zeros_like(chunk_counts), chunk_counts
        )
        ends = np.minimum(np.repeat(ends, chunk_counts), starts + max_windows)
        text_ids = np.repeat(text_ids, chunk_counts)
        # Positions where an anchor slides out of the window and the next anchor has the same hash.
        recurrences = np.flatnonzero(seed_hashes[: len(anchors)][:-1] == anchors[1:])
        columns = {
            "offset": (starts - offsets[text_ids]).astype(np.int32),
            "size": (ends - starts + self.length - 1).astype(np.int32),
            "anchor": anchors[starts].view(np.int64),
            "recurs": np.searchsorted(recurrences, starts)
            < np.searchsorted(recurrences, ends - 1),
        }
        chunks = pa.StructArray.from_arrays(columns.values(), names=columns.keys())
        list_offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(list_offsets, chunks)

    def _alignments(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunk indices and paddings that align each anchor occurrence to a symbol."""
        seed_length = self.seed_lengths[0]
        width = self.symbol_bytes
        seed_counts = np.diff(offsets) - seed_length + 1
        seed_offsets = lengths_to_offsets(seed_counts)
        seed_hashes = window_hashes(data, seed_length)[
            ranges(offsets[:-1], seed_counts)
        ]
        anchor_indices = np.flatnonzero(
            seed_hashes
            == np.repeat(
                np.minimum.reduceat(seed_hashes, seed_offsets[:-1]), seed_counts
            )
        )
        chunk_ids = np.searchsorted(seed_offsets, anchor_indices, "right") - 1
        return np.divmod(
            np.unique(
                chunk_ids * width + (seed_offsets[chunk_ids] - anchor_indices) % width
            ),
            width,
        )

    def _string_bounds(self, sizes: np.ndarray, padding: np.ndarray) -> np.ndarray:
        """Return string offsets in symbols, reserving space for a terminator after each string."""
        return lengths_to_offsets((padding + sizes - 1) // self.symbol_bytes + 2)

    def _read_transforms(
        self, shards: Iterable[pa.RecordBatch]
    ) -> Iterator[BurrowsWheelerTransform]:
        for shard in shards:
            strings = shard["strings"].flatten()
            sizes, padding = (
                strings.field(name).to_numpy() for name in ("size", "padding")
            )
            yield BurrowsWheelerTransform(
                np.frombuffer(shard["previous"][0].as_py(), f"<u{self.symbol_bytes}"),
                np.frombuffer(shard["positions"][0].as_py(), np.int32),
                self._string_bounds(sizes, padding)[1:] - 1,
            )


def _repeated_window_mask(
    interval_ids: np.ndarray, flanking_bytes: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Flag windows that have weight > 1 or match another window's interval and flanking bytes."""
    order = np.lexsort((flanking_bytes, interval_ids))
    matches_next = (np.diff(interval_ids[order]) == 0) & (
        np.diff(flanking_bytes[order]) == 0
    )
    is_repeated = weights > 1
    is_repeated[order[1:][matches_next]] = is_repeated[order[:-1][matches_next]] = True
    return is_repeated
