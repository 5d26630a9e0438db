from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.llm.fingerprints import (
    NUM_SKETCHES,
    fingerprint_documents,
    fingerprint_similarity,
    compute_order_sketches,
)
from feedgauge.llm.rolling import mixed, window_hashes
from feedgauge.llm.words import split_words
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    replace_words,
    generate_text,
)


def reference_sketches(text: str, k: int) -> list[int]:
    """Compute Order MinHash sketches naively, one k-mer and one hash function at a time."""

    def mix_hash(value: int) -> int:
        return int(mixed(np.array([value % 2**64], np.uint64))[0])

    hashes = split_words([text]).hashes
    kmers = [
        mix_hash(int(window_hash))
        for window_hash in window_hashes(hashes, min(k, len(hashes)))
    ]
    occurrences, labels = Counter(), []
    for kmer in kmers:
        labels.append(mix_hash(kmer + occurrences[kmer]))
        occurrences[kmer] += 1
    sketches = []
    for salt in map(mix_hash, range(1, NUM_SKETCHES + 1)):
        min_hash_indices = sorted(
            range(len(kmers)), key=lambda i: labels[i] * (salt | 1) % 2**32
        )[:2]
        sketches.append(
            mix_hash(
                mix_hash(salt + kmers[min(min_hash_indices)])
                + kmers[max(min_hash_indices)]
            )
        )
    return sketches


def similarity_to_first(spark, texts) -> list[float]:
    df = fingerprint_documents(documents(spark, texts))
    first_fingerprint = F.lit(df.first().fingerprint)
    return [
        row[0]
        for row in df.select(
            fingerprint_similarity(first_fingerprint, F.col("fingerprint"))
        ).collect()
    ]


@settings(max_examples=50)
@given(st.lists(st.text("ab ", max_size=40).map("a {}".format), min_size=1, max_size=4))
def test_sketches_match_reference(texts):
    actual = compute_order_sketches(texts, split_words(texts), 3)
    assert actual.tolist() == [reference_sketches(text, 3) for text in texts]


def test_similarity_decreases_with_edit_count(spark):
    text = generate_text(1, 1000)
    variants = [
        text.upper(),
        *(replace_words(text, *range(0, 1000, step)) for step in (100, 25, 10)),
    ]
    scores = similarity_to_first(spark, [text, *variants, generate_text(2, 1000)])[1:]
    assert scores == sorted(set(scores), reverse=True)
    assert scores == pytest.approx([1, 0.9, 0.67, 0.33, 0], abs=0.15) and scores[
        ::4
    ] == [1, 0]


def test_reordering_and_repetition_reduce_similarity_despite_shared_kmers(spark):
    parts = [generate_text(seed, 200) for seed in range(10)]
    texts = [" ".join(order) for order in (parts, parts[::-1], parts * 4)]
    assert max(similarity_to_first(spark, texts)[1:]) < 0.5


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    rows = fingerprint_documents(odd_documents).collect()
    pairs = {(row.text or "", row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len({text for text, _ in pairs})
        == len({fingerprint for _, fingerprint in pairs})
    )
    assert_columns_preserved(rows, "fingerprint")
    assert fingerprint_documents(no_documents).collect() == []
