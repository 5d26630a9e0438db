"""Near-duplicate detection: Order MinHash generates candidates and banded alignment verifies them."""

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.alignment import SequenceSlices, edit_similarities
from feedgauge.llm.batches import (
    iter_chunks,
    limit_batch_size,
    lengths_to_offsets,
    positions_in_runs,
    ranges,
    run_starts,
)
from feedgauge.llm.corpus import (
    join_document_results,
    assign_row_ids,
    unpack_rows,
    sanitize_text,
)
from feedgauge.llm.fingerprints import KMER_WORDS, NUM_SKETCHES, compute_order_sketches
from feedgauge.llm.linking import MatchCriteria, link_members, shared_buckets
from feedgauge.llm.parcels import (
    PACKED_PARTITION_SCHEMA,
    PhasedRecords,
    make_records,
    concat_records,
    map_record_partitions,
    partition_records,
    choose_partition_count,
)
from feedgauge.llm.rolling import mixed, window_hashes
from feedgauge.llm.words import (
    WORD_HASH_BYTES,
    split_words,
    unpack_words,
    build_word_table,
)
from feedgauge.llm.workspace import (
    Materializer,
    run_in_passes,
    persist_result,
    choose_pass_count,
    workspace,
)

SKETCHED = "content binary, length int, buckets array<bigint>"

# Documents with too many unshared shingles are first pruned from buckets larger than this.
CROWD_MEMBERS = 64
RUN_WORDS = 3

# Shingle record. `uses` is set to 0 once the shingle is known to occur in multiple documents.
RUN = np.dtype([("run", "u8"), ("id", "i8"), ("uses", "i4")])

# Size of a document's parity bitmap. Each word flips one bit, chosen by its hash and occurrence
# index, so the words two documents share cancel out under XOR, however many there are.
TALLY_BITS = 4096

# Probing this many buckets catches most pairs seen in an earlier bucket without building a set.
PROBED_BUCKETS = 4


def near_duplicate_classes(
    documents: DataFrame, similarity: float = 0.8, kmer_words: int = KMER_WORDS
) -> DataFrame:
    """Return `doc_id`, `class_id` and `is_duplicate` for each document.

    Two documents are linked if they share a sketch and their word-level edit distance is at most
    `1 - similarity` times the longer length. Classes are the connected components, identified by
    their smallest `doc_id`; all other documents in a class are duplicates. One shared sketch is
    enough, but a pair can be missed if evenly spread edits leave few k-mers intact.

    Documents with identical word sequences, including duplicate rows, always share a class. Texts
    without words are linked only if they are equal, with null treated as empty. A null `doc_id`
    sorts last, and a class containing only such rows has a null `class_id`.
    """
    rows = assign_row_ids(documents)
    ids = rows.select("row_id", F.col("row.doc_id").alias("doc_id"))
    class_ids = ids.toDF("root", "class_id")
    duplicates = _find_duplicates(rows, similarity, kmer_words).join(class_ids, "root")
    is_duplicate = F.col("root").isNotNull()
    return join_document_results(ids, duplicates, "left").select(
        "doc_id",
        F.when(is_duplicate, F.col("class_id"))
        .otherwise(F.col("doc_id"))
        .alias("class_id"),
        is_duplicate.alias("is_duplicate"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: float = 0.8, kmer_words: int = KMER_WORDS
) -> DataFrame:
    """Keep only the first row of each class found by `near_duplicate_classes`."""
    rows = assign_row_ids(documents)
    return unpack_rows(
        join_document_results(
            rows, _find_duplicates(rows, similarity, kmer_words), "left_anti"
        )
    )


def _find_duplicates(rows: DataFrame, similarity: float, kmer_words: int) -> DataFrame:
    """Return `row_id` and `root` for every document except the first in each class."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1")

    def sketch_batch(texts: pa.Array) -> pa.Array:
        parts = [
            _sketch_texts(texts[chunk].to_pylist(), kmer_words)
            for chunk in iter_chunks(texts)
        ]
        return pa.concat_arrays(parts)

    limit_batch_size(rows.sparkSession)
    with workspace(rows.sparkSession) as store:
        sketch = F.arrow_udf(sketch_batch, SKETCHED)(sanitize_text("row.text"))
        sketches = store(
            rows.select("row_id", sketch.alias("found")).select("row_id", "found.*")
        )
        distinct_documents = store(
            sketches.groupBy("content").agg(
                F.min("row_id").alias("id"),
                F.first("buckets").alias("buckets"),
                F.first(F.struct("length")).alias("traits"),
            )
        )
        classes = _link_distinct_documents(rows, distinct_documents, similarity, store)
        roots = distinct_documents.join(classes, "id", "left").select(
            "content", F.coalesce("root", "id").alias("root")
        )
        return persist_result(
            sketches.join(roots, "content")
            .filter("row_id != root")
            .select("row_id", "root")
        )


def _link_distinct_documents(
    rows: DataFrame,
    distinct_documents: DataFrame,
    similarity: float,
    store: Materializer,
) -> DataFrame:
    members = shared_buckets(distinct_documents, store)
    words = store(
        build_word_table(rows, members.select("id")).select("row_id", "words")
    )
    members = _prune_unmatchable_members(members, words, similarity, store)
    num_documents, total_words = distinct_documents.selectExpr(
        "count(*)", "coalesce(sum(traits.length), 0)"
    ).first()

    def has_similar_length(left: Column, right: Column) -> Column:
        lengths = left["length"], right["length"]
        return F.least(*lengths) >= similarity * F.greatest(*lengths, F.lit(1)) - 1e-9

    def is_candidate_pair(left: Column, right: Column) -> Column:
        lengths = left["length"], right["length"]
        left_buckets = left["earlier"]
        right_buckets = right["earlier"]
        probes = (
            F.array_contains(right_buckets, F.get(left_buckets, i))
            for i in range(PROBED_BUCKETS)
        )
        already_seen = reduce(
            lambda a, b: a | b, [*probes, F.arrays_overlap(left_buckets, right_buckets)]
        )
        # Each bit that differs between the bitmaps implies a word that no alignment can match.
        bit_counts = F.zip_with(
            left["tally"], right["tally"], lambda a, b: F.bit_count(a.bitwiseXOR(b))
        )
        min_unmatched = F.aggregate(bit_counts, F.lit(0), lambda acc, x: acc + x)
        has_enough_overlap = (
            sum(lengths) - min_unmatched >= 2 * similarity * F.greatest(*lengths) - 1e-6
        )
        return F.when(~has_similar_length(left, right) | already_seen, False).otherwise(
            has_enough_overlap
        )

    def meets_edit_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        sides = _unpack_sequences(left), _unpack_sequences(right)
        max_lengths = np.maximum(*(side.lengths for side in sides))
        is_match = _count_common_words(*sides) >= similarity * max_lengths - 1e-6
        candidates = (
            SequenceSlices(side.values, side.starts[is_match], side.lengths[is_match])
            for side in sides
        )
        is_match[is_match] = edit_similarities(*candidates, similarity) > 0
        return pa.array(is_match)

    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = store(pairs)
        corpus_bytes = total_words * WORD_HASH_BYTES
        num_passes = choose_pass_count(
            pairs.count() * corpus_bytes / max(num_documents, 1), corpus_bytes
        )

        def run_pass(pass_index: int) -> DataFrame:
            pass_pairs = pairs.filter(
                F.pmod(F.xxhash64("a"), F.lit(num_passes)) == pass_index
            )
            for key, side in (("a", "left"), ("b", "right")):
                pass_pairs = pass_pairs.join(words.toDF(key, side).hint("merge"), key)
            return pass_pairs.filter(
                F.arrow_udf(meets_edit_similarity, "boolean")("left", "right")
            ).select("a", "b")

        return run_in_passes(num_passes, run_pass, store)

    enrich_traits = partial(_with_word_counts, words=words, store=store)
    return link_members(
        members,
        MatchCriteria(
            has_similar_length, is_candidate_pair, verify_pairs, detailed=enrich_traits
        ),
        store,
    )


def _with_word_counts(
    members: DataFrame, words: DataFrame, store: Materializer
) -> DataFrame:
    """Add each member's word parity bitmap (`tally`) and `earlier` buckets to its `traits`."""
    buckets = members.groupBy("id").agg(F.sort_array(F.collect_list("bucket")))
    bitmap = F.arrow_udf(_count_words, "array<bigint>")("words")
    features = join_document_results(words, buckets.toDF("row_id", "buckets")).select(
        F.col("row_id").alias("id"), "buckets", bitmap.alias("tally")
    )
    earlier_buckets = F.filter("buckets", lambda other: other < F.col("bucket")).alias(
        "earlier"
    )
    enriched = members.join(store(features).hint("merge"), "id")
    traits = F.struct("traits.length", "tally", earlier_buckets)
    return enriched.withColumn("traits", traits).select(members.columns)


def _count_words(packed_words: pa.Array) -> pa.Array:
    hashes, _, lengths = _unpack_sequences(packed_words)
    keys = np.sort(np.arange(len(lengths)).repeat(lengths) << 32 | hashes)
    occurrence_keys = positions_in_runs(keys) << 32 | keys & 0xFFFFFFFF
    bit_indices = (keys >> 32) * TALLY_BITS + mixed(
        occurrence_keys.view(np.uint64)
    ).view(np.int64) % TALLY_BITS
    offsets = np.arange(len(lengths) + 1, dtype=np.int32) * (TALLY_BITS // 64)
    bitmaps = np.zeros(offsets[-1], np.int64)
    np.bitwise_xor.at(bitmaps, bit_indices >> 6, 1 << (bit_indices & 63))
    return pa.ListArray.from_arrays(offsets, bitmaps)


def _prune_unmatchable_members(
    members: DataFrame, words: DataFrame, similarity: float, store: Materializer
) -> DataFrame:
    """Remove documents from hot buckets if they cannot match any other document in those buckets.

    One edit changes at most `RUN_WORDS` shingles of that length, so no match is lost. Documents
    that only share boilerplate, such as a footer, therefore have linear rather than quadratic cost.
    """
    is_hot = F.col("size") > CROWD_MEMBERS
    lengths = members.filter(is_hot).select("id", "traits.length").distinct()
    total_words = lengths.agg(F.sum("length")).first()[0]
    if not total_words:
        return members
    parts = choose_partition_count(words.sparkSession, total_words * RUN.itemsize)
    hot_documents = words.toDF("id", "words").join(lengths.select("id"), "id")
    shingles = hot_documents.mapInArrow(
        partial(_partition_shingles, parts), PACKED_PARTITION_SCHEMA
    )
    unshared_counts = map_record_partitions(
        shingles, parts, RUN, _count_unshared_shingles, "id bigint, uses bigint"
    )
    unshared_counts = unshared_counts.groupBy("id").agg(F.sum("uses").alias("own"))
    max_unshared = RUN_WORDS * (1 - similarity) * F.col("traits.length") + 1e-6
    is_unmatchable = is_hot & (F.coalesce("own", F.lit(0)) > max_unshared)
    retained = (
        members.join(unshared_counts, "id", "left")
        .filter(~is_unmatchable)
        .groupBy("id", "traits")
    )
    return shared_buckets(
        store(retained.agg(F.collect_list("bucket").alias("buckets"))), store
    )


def _partition_shingles(
    parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition shingles by hash, pre-aggregating each batch so boilerplate does not cause skew."""
    for batch in filter(len, batches):
        hashes, starts, lengths = _unpack_sequences(batch["words"])
        counts = np.maximum(lengths - RUN_WORDS + 1, 0)
        if counts.any():
            shingle_hashes = mixed(
                window_hashes(hashes, RUN_WORDS)[ranges(starts, counts)]
            )
            row_ids = batch["id"].to_numpy().repeat(counts)
            shingles = _merge_shingles(
                make_records(
                    RUN, len(shingle_hashes), run=shingle_hashes, id=row_ids, uses=1
                )
            )
            yield partition_records(shingles, shingles["run"], parts)


def _count_unshared_shingles(turns: PhasedRecords) -> Iterator[pa.RecordBatch]:
    """Count, within one partition, each document's occurrences of shingles unique to it."""
    shingles = _merge_shingles(concat_records([records for _, records in turns]))
    ids, id_indices = np.unique(shingles["id"], return_inverse=True)
    yield pa.record_batch(
        {"id": ids, "uses": np.bincount(id_indices, shingles["uses"]).astype(np.int64)}
    )


def _merge_shingles(shingles: np.ndarray) -> np.ndarray:
    shingles = shingles.take(np.argsort(shingles["run"]))
    starts = run_starts(shingles["run"])
    is_unshared = np.minimum.reduceat(shingles["id"], starts) == np.maximum.reduceat(
        shingles["id"], starts
    )
    merged = shingles.take(starts)
    merged["uses"] = np.add.reduceat(shingles["uses"], starts) * is_unshared
    return merged


def _count_common_words(left: SequenceSlices, right: SequenceSlices) -> np.ndarray:
    """Count each pair's common words, ignoring order, as an upper bound on alignment matches."""
    pair_indices = np.arange(len(left.lengths))
    keys_by_side = (
        pair_indices.repeat(side.lengths) << 32 | side.values for side in (left, right)
    )
    keys = np.sort(
        np.concatenate(
            [side_keys << 1 | side for side, side_keys in enumerate(keys_by_side)]
        )
    )
    bounds = np.append(run_starts(keys >> 1), len(keys))
    right_counts = np.diff(lengths_to_offsets(keys & 1)[bounds])
    common_counts = np.minimum(right_counts, np.diff(bounds) - right_counts)
    return np.bincount(keys[bounds[:-1]] >> 33, common_counts, len(pair_indices))


def _sketch_texts(texts: list[str], kmer_words: int) -> pa.StructArray:
    words = split_words(texts)
    sketches = compute_order_sketches(texts, words, kmer_words)
    content_hashes = [
        hashlib.blake2b(
            words.hashes[lo:hi] if hi > lo else text.encode(), digest_size=16
        ).digest()
        for text, lo, hi in zip(texts, words.bounds, words.bounds[1:])
    ]
    row_indices = np.arange(len(texts) + 1, dtype=np.int32)
    columns = {
        "content": pa.array(content_hashes, pa.binary()),
        "length": pa.array(np.diff(words.bounds), pa.int32()),
        "buckets": pa.ListArray.from_arrays(
            row_indices * NUM_SKETCHES, sketches.ravel().view(np.int64)
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), names=columns.keys())


def _unpack_sequences(packed_words: pa.Array) -> SequenceSlices:
    hashes, bounds = unpack_words(packed_words)
    return SequenceSlices(hashes, bounds[:-1], np.diff(bounds))
