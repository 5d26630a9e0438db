"""Order MinHash fingerprints, sensitive to edits and reordering (Marçais et al. 2019).

A k-mer is a sequence of consecutive words, labelled with its number of previous occurrences. Each
of `NUM_SKETCHES` hash functions selects the k-mers with the smallest hashes, which are then hashed
in text order. Two texts match on a sketch only if they share those k-mers, with the same
multiplicity and in the same order.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    iter_chunks,
    limit_batch_size,
    lengths_to_offsets,
    positions_in_runs,
    ranges,
)
from feedgauge.llm.corpus import sanitize_text
from feedgauge.llm.rolling import mixed, span_hashes
from feedgauge.llm.words import TokenizedTexts, split_words

NUM_SKETCHES = 64
KMER_WORDS = 5
KMERS_PER_SKETCH = 2
HEX_DIGITS = 8
RANKS_PER_BATCH = 1 << 20


def fingerprint_documents(
    documents_df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    kmer_words: int = KMER_WORDS,
) -> DataFrame:
    """Add `output_col`, the hex-encoded sketches of the whole text, without a shuffle.

    Texts with the same words have the same fingerprint, as do duplicate rows. A text shorter than a
    k-mer is treated as one k-mer, and a text without words is hashed as is. Null counts as empty.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        fingerprints = []
        for chunk_slice in iter_chunks(texts):
            chunk = texts[chunk_slice].to_pylist()
            sketches = compute_order_sketches(
                chunk, split_words(chunk), kmer_words
            ).astype(">u4")
            fingerprints += [row.tobytes().hex() for row in sketches]
        return pa.array(fingerprints, pa.string())

    limit_batch_size(documents_df.sparkSession)
    return documents_df.withColumn(
        output_col, F.arrow_udf(compute_fingerprints, "string")(sanitize_text(text_col))
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate from two fingerprints the fraction of k-mers the texts share in the same order.

    The result is 1 for identical texts and 0 for unrelated ones.
    """

    def get_sketch(fingerprint: Column, start: Column) -> Column:
        return F.substring(fingerprint.cast("binary"), start, HEX_DIGITS)

    starts = F.sequence(F.lit(1), F.lit(NUM_SKETCHES * HEX_DIGITS), F.lit(HEX_DIGITS))
    matches = F.filter(
        starts, lambda start: get_sketch(left, start) == get_sketch(right, start)
    )
    return F.pow(F.size(matches) / NUM_SKETCHES, 1 / KMERS_PER_SKETCH)


def compute_order_sketches(
    texts: Sequence[str], words: TokenizedTexts, kmer_words: int
) -> np.ndarray:
    """Return one row of `NUM_SKETCHES` 64-bit sketches for each text."""
    lengths = np.diff(words.bounds)
    kmer_counts = np.maximum(lengths - kmer_words + 1, 1)
    bounds = lengths_to_offsets(kmer_counts)
    starts = ranges(words.bounds[:-1], kmer_counts)
    ends = starts + np.repeat(np.minimum(lengths, kmer_words), kmer_counts)
    kmers = mixed(span_hashes(words.hashes, starts, ends))
    for text_idx in np.flatnonzero(lengths == 0):
        kmers[bounds[text_idx]] = zlib.crc32(texts[text_idx].encode())

    text_kmer_keys = kmers + np.repeat(
        mixed(np.arange(len(texts), dtype=np.uint64)), kmer_counts
    )
    order = np.argsort(text_kmer_keys, kind="stable")
    occurrence_idx = np.empty_like(kmers)
    occurrence_idx[order] = positions_in_runs(text_kmer_keys[order])
    labelled_kmers = mixed(kmers + occurrence_idx).astype(np.uint32)

    salts = mixed(np.arange(1, NUM_SKETCHES + 1, dtype=np.uint64))
    multipliers = (salts | 1).astype(np.uint32)
    min_positions = [
        _min_hash_positions(labelled_kmers[lo:hi], multipliers) + lo
        for lo, hi in zip(bounds, bounds[1:])
    ]
    sketches = salts
    for positions in np.sort(np.stack(min_positions, axis=1), axis=0):
        sketches = mixed(sketches + kmers[positions])
    return sketches


def _min_hash_positions(kmers: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """Return the positions of the lowest-hashing k-mers, one column per multiplicative hash."""
    positions = np.zeros((KMERS_PER_SKETCH, NUM_SKETCHES), np.int64)
    batch_size = max(RANKS_PER_BATCH // len(kmers), 1)
    for start in range(0, NUM_SKETCHES, batch_size):
        ranks = multipliers[start : start + batch_size, None] * kmers
        for min_positions in positions[:, start : start + batch_size]:
            min_positions[:] = ranks.argmin(axis=1)
            ranks[np.arange(len(ranks)), min_positions] = 2**32 - 1
    return positions
