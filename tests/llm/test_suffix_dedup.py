import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import suffix_dedup
from feedgauge.llm.bwt import merge, compute_bwt
from feedgauge.llm.queries import repeated_bytes
from feedgauge.llm.suffix_dedup import remove_repeats
from tests.llm.corpora import assert_columns_preserved, documents, generate_text

STRINGS = st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=4)


def brute_force_dedup(
    texts: list[str | None], length: int = 200
) -> list[tuple[list, bytes]]:
    """Return each text's removed spans and remaining bytes by counting every sliding window."""
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(raw[i : i + length]) for i in range(len(raw) - length + 1)]
        for raw in encoded_texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for raw, doc_hashes in zip(encoded_texts, window_hashes):
        duplicate_mask = np.zeros(len(raw), bool)
        for start in (
            i for i, window_hash in enumerate(doc_hashes) if counts[window_hash] > 1
        ):
            duplicate_mask[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        results.append(
            (
                [*zip(bounds[::2], bounds[1::2])],
                np.frombuffer(raw, "u1")[~duplicate_mask].tobytes(),
            )
        )
    return results


def assert_matches_brute_force(rows, length: int = 200) -> None:
    assert [(row.spans, row.kept) for row in rows] == brute_force_dedup(
        [r.text for r in rows], length
    )
    assert all(row.n_bytes - row.n_removed == len(row.kept) for row in rows)


@settings(max_examples=300)
@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 14))
def test_bwt_merge_matches_full_suffix_sort(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        symbols = np.array(
            [symbol for string in strings for symbol in (*string, 0)], np.uint64
        )
        transforms.append(
            compute_bwt(symbols, np.cumsum([len(string) + 1 for string in strings]) - 1)
        )
        shard_suffixes = [
            string[start:][:depth]
            for string in strings
            for start in range(len(string) + 1)
        ]
        suffixes += [shard_suffixes[position] for position in transforms[-1].positions]
        assert (transforms[-1].symbols() == symbols).all()
    interleave, lcp = merge(transforms, depth)
    merged = [suffixes[row] for row in interleave]
    assert merged == sorted(suffixes)
    assert lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


def test_sample_matches_brute_force(spark, sample_dir, sample_documents):
    texts = {doc_id: row["text"] for doc_id, row in sorted(sample_documents.items())}
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, remaining_bytes) in zip(
            texts.items(), brute_force_dedup(list(texts.values()))
        )
        for n_bytes in [len(text.encode())]
    ]
    assert sorted(repeated_bytes(spark, sample_dir).collect()) == expected


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    a, b, c, d = (generate_text(seed, 60)[:250] for seed in "abcd")
    texts = [
        f"<{a[:199]}>",
        f"[{a[:199]}]",
        f"<{b[:200]}>",
        f"[{b[:200]}]",
        c[:125],
        c[125:],
        c,
    ]
    texts += [f"é{d}é", f"©{d}è", "x" * 200, "y" * 201, "abc" * 67, "abcd" * 51]
    texts += [
        f"({generate_text(period, 30)[:period] * (700 // period)})"
        for period in range(5, 170, 7)
    ]
    rows = sorted(remove_repeats(documents(spark, texts)).collect())
    removed_counts = [row.n_removed for row in rows[:13]]
    assert removed_counts == [0, 0, 200, 200, 0, 0, 0, 252, 252, 0, 201, 0, 204]
    assert_matches_brute_force(rows)


@pytest.mark.parametrize("length", [25, 48])
def test_matches_brute_force_with_skewed_anchors_and_many_buckets(
    spark, monkeypatch, length
):
    monkeypatch.setattr(suffix_dedup, "PIECES_PER_ANCHOR", 2)
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 20_000)
    rng = random.Random(length)
    phrases = [generate_text(seed, 2) for seed in range(4)] + [
        "a",
        "aaaaaaaaaaaa",
        "é",
        "b",
    ]
    texts = ["".join(rng.choices(phrases, k=rng.randrange(30))) for _ in range(120)]
    assert_matches_brute_force(
        remove_repeats(documents(spark, texts + texts[:9]), length).collect(), length
    )


def test_handles_edge_case_rows(odd_documents):
    rows = remove_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert_matches_brute_force(rows)
    assert_columns_preserved(rows, "spans", "kept")


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeats(no_documents).collect() == []
