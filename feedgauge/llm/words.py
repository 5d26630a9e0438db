"""Tokenize texts into sequences of word hashes.

A word is a run of Unicode letters, marks and digits in any script, compared case-insensitively.
All other characters are separators.
"""

import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    binary_array,
    byte_view,
    iter_chunks,
    lengths_to_offsets,
)
from feedgauge.llm.corpus import join_document_results, sanitize_text
from feedgauge.llm.rolling import mixed, span_hashes

WORD_HASH_BYTES = 4


class TokenizedTexts(NamedTuple):
    """Flattened words of multiple texts. Text `i` occupies `bounds[i]:bounds[i + 1]`."""

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def split_words(texts: Sequence[str]) -> TokenizedTexts:
    """Return each word's 32-bit hash and its start and end character offsets within its text."""
    text_offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
    casefolded = map_characters(f" {' '.join(texts)} ", _casefold_codepoint)
    is_word_char = casefolded != 0
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    starts, ends = boundaries[0::2], boundaries[1::2]
    hashes = mixed(span_hashes(casefolded, starts, ends)).astype(np.uint32)
    bounds = np.searchsorted(starts, text_offsets)
    base_offsets = np.repeat(text_offsets[:-1], np.diff(bounds))
    return TokenizedTexts(hashes, bounds, starts - base_offsets, ends - base_offsets)


def map_characters(
    text: str, func: Callable[[str], int], dtype: type = np.uint32
) -> np.ndarray:
    """Map each character through `func` using a lookup table, with one call per code point."""
    codepoints = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    alphabet = [*range(128), *np.unique(codepoints[codepoints >= 128]).tolist()]
    lookup = np.zeros(alphabet[-1] + 1, dtype)
    lookup[alphabet] = [func(chr(codepoint)) for codepoint in alphabet]
    return lookup.take(codepoints)


def build_word_table(
    documents_df: DataFrame, row_ids_df: DataFrame | None = None
) -> DataFrame:
    """Return `row_id`, `doc_id` and packed word hashes (`words`), optionally filtered by row id."""
    pack_udf = F.arrow_udf(_pack_words, "binary")
    if row_ids_df is not None:
        documents_df = join_document_results(
            documents_df, row_ids_df.toDF("row_id").distinct(), "left_semi"
        )
    return documents_df.select(
        "row_id",
        F.col("row.doc_id").cast("long").alias("doc_id"),
        pack_udf(sanitize_text("row.text")).alias("words"),
    )


def unpack_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values into a flat array of word hashes and its row offsets."""
    data, offsets = byte_view(words)
    return data.copy().view(np.uint32), offsets // WORD_HASH_BYTES


def _pack_words(texts: pa.Array) -> pa.Array:
    batches = (split_words(texts[chunk].to_pylist()) for chunk in iter_chunks(texts))
    return pa.concat_arrays(
        [binary_array(words.hashes, words.bounds) for words in batches]
    )


def _casefold_codepoint(character: str) -> int:
    if unicodedata.category(character)[0] not in "LMN":
        return 0
    casefolded = character.casefold()
    return ord(casefolded if len(casefolded) == 1 else character.lower()[0])
