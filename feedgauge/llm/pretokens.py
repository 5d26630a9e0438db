"""Pre-tokenization for byte-level BPE."""

import numpy as np
import pyarrow as pa
import regex

from feedgauge.llm.batches import binary_array, byte_view, iter_chunks
from feedgauge.llm.words import map_characters

# The pre-tokenization pattern that the rank files were trained with.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CONTRACTIONS = (b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d")

# Character classes used by `PATTERN`, numbered by capture group. Any other character is class 0.
CHAR_CLASS_PATTERN = regex.compile(r"(\s)|(\p{L})|(\p{N})")
WHITESPACE_CLASS = 1


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of `PATTERN` as a binary array, and each text's offsets into that array.

    The pattern depends only on the classes of adjacent characters, so finding token boundaries can
    be vectorized, which is several times faster than running the regex.
    """
    data, offsets = byte_view(texts)
    token_starts = [
        offsets[chunk.start] + _find_token_starts(*byte_view(texts[chunk]))
        for chunk in iter_chunks(texts)
    ]
    token_offsets = np.concatenate([*token_starts, [len(data)]])
    return binary_array(data, token_offsets), np.searchsorted(token_offsets, offsets)


def _find_token_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each pre-token."""
    char_offsets = np.flatnonzero((data & 0xC0) != 0x80)
    first_bytes = np.append(data[char_offsets], np.zeros(2, np.uint8))
    char_classes = map_characters(data.tobytes().decode(), _classify_char, np.uint8)
    num_chars = len(char_classes)
    is_text_start = np.zeros(num_chars + 2, bool)
    is_text_start[np.searchsorted(char_offsets, offsets)] = True

    is_token_start = is_text_start.copy()
    is_token_start[1:num_chars] |= char_classes[1:] != char_classes[:-1]
    # Split off the last whitespace character before a word. If it is a space, prefix it to the word.
    is_whitespace = char_classes == WHITESPACE_CLASS
    last_whitespace = np.flatnonzero(
        is_whitespace[:-1] & ~is_whitespace[1:] & ~is_text_start[1:num_chars]
    )
    is_token_start[last_whitespace] = True
    is_token_start[last_whitespace[first_bytes[last_whitespace] == ord(" ")] + 1] = (
        False
    )

    apostrophes = np.flatnonzero(is_token_start & (first_bytes == ord("'")))
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for i, byte in enumerate(contraction[1:], 1):
            matches = matches[
                (first_bytes[matches + i] == byte) & ~is_text_start[matches + i]
            ]
        is_token_start[matches + 1] = False
        is_token_start[matches + len(contraction)] = True
    return char_offsets[is_token_start[:num_chars]]


def _classify_char(character: str) -> int:
    match = CHAR_CLASS_PATTERN.match(character)
    return match.lastindex if match else 0
