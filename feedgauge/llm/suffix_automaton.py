"""Suffix automaton of a reference text, used to parse other texts into greedy longest matches."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from feedgauge.llm.batches import lengths_to_offsets

# Texts are split into zero-padded lanes of this many bytes for vectorized parsing.
LANE_BYTES = 512
PADDING, UNKNOWN = 0, 1


class Lanes(NamedTuple):
    """Texts split into lanes and transposed so that `steps[i]` holds byte `i` of every lane."""

    steps: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Lanes":
        lane_counts = [len(text) // LANE_BYTES + 1 for text in texts]
        padded = b"".join(
            text.ljust(n * LANE_BYTES, b"\0") for text, n in zip(texts, lane_counts)
        )
        steps = np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T
        return cls(
            np.ascontiguousarray(steps), lengths_to_offsets(np.array(lane_counts))
        )


def build_automaton_edges(text: bytes) -> np.ndarray:
    """Build the suffix automaton of `text` and return its edges as (state, byte, next state) rows.

    Uses the online construction of Blumer et al. (1985). State 0 is the initial state, and there
    are at most three edges per input byte.
    """
    edges: list[dict[int, int]] = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last_state = 0
    for byte in text:
        state, last_state = last_state, len(edges)
        edges.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in edges[state]:
            edges[state][byte] = last_state
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last_state] = edges[state][byte]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(edges)
            edges.append(dict(edges[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last_state] = clone
            while state >= 0 and edges[state][byte] == target:
                edges[state][byte] = clone
                state = suffix_links[state]
    flat_edges = (
        n
        for state, outgoing in enumerate(edges)
        for edge in outgoing.items()
        for n in (state, *edge)
    )
    return np.fromiter(flat_edges, np.int32).reshape(-1, 3)


def count_phrases(edges: np.ndarray, lanes: Lanes) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each text.

    A byte outside the automaton's alphabet counts as its own phrase. Phrases never span lanes.
    """
    symbols, transitions = _build_transition_table(edges)
    states = np.zeros(lanes.steps.shape[1], np.int32)
    phrase_counts = np.zeros_like(states)
    for step in lanes.steps:
        transition = transitions.take(states + symbols.take(step))
        phrase_counts += transition & 1
        states = transition >> 1
    return np.add.reduceat(phrase_counts, lanes.bounds[:-1], dtype=np.int64)


def _build_transition_table(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte-to-column lookup and a flattened transition table with one row per state.

    Each entry is the next state's row offset shifted left by one bit, with the low bit set if the
    transition starts a new phrase.
    """
    sources, labels, targets = edges.T
    alphabet = np.flatnonzero(np.bincount(labels))
    width = len(alphabet) + 2
    symbols = np.full(256, UNKNOWN, np.intp)
    symbols[alphabet] = np.arange(2, width)
    symbols[0] = PADDING

    restart_row = np.ones(width, np.int32)
    restart_row[PADDING] = 0
    restart_row[symbols[labels[sources == 0]]] += 2 * width * targets[sources == 0]
    transitions = np.tile(restart_row, (targets.max() + 1, 1))
    transitions[sources, symbols[labels]] = 2 * width * targets + (sources == 0)
    return symbols, transitions.ravel()
