"""Exact substring deduplication by merging per-shard Burrows-Wheeler transforms (BWTs).

A single BWT of the whole corpus would need a shuffle for every merge pass. Instead, the corpus is
split into chunks such that equal windows hash to the same bucket (see `pieces`). Separate tasks
transform a bucket's shards and another merges them, so each handles a bounded amount of text.
"""

import math
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import limit_batch_size
from feedgauge.llm.corpus import join_document_results, assign_row_ids, unpack_rows
from feedgauge.llm.pieces import (
    CHUNKS_SCHEMA,
    REPEATS_SCHEMA,
    SHARD_SCHEMA,
    RepeatFinder,
)
from feedgauge.llm.spans import covered_length, merge_spans, outside
from feedgauge.llm.workspace import Materializer, persist_result, workspace
from feedgauge.operators.partitioning import broadcast_if_small

MIN_LENGTH = 16
BUCKET_BYTES = 1 << 21
SHARDS_PER_BUCKET = 4

# An anchor with more distinct chunks than this is skewed, and they are re-split with longer seeds.
PIECES_PER_ANCHOR = 512


def remove_repeats(documents_df: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    All occurrences are removed, including overlapping ones and those within a single document.
    Substrings never span documents and are matched against the original input, not the text left
    after removal. Adds `n_bytes`, `n_removed`, `spans` (maximal removed ranges as UTF-8 byte
    offsets) and `kept` (the remaining bytes, which may include partial characters).

    Null text is treated as empty. Each row is a separate document regardless of `doc_id`, so
    duplicate rows count as repeats of each other.
    """
    if length < MIN_LENGTH:
        raise ValueError(f"length must be at least {MIN_LENGTH}")
    limit_batch_size(documents_df.sparkSession)
    indexed_df = assign_row_ids(documents_df)
    text_bytes = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    with workspace(documents_df.sparkSession) as store:
        texts_df = indexed_df.select("row_id", text_bytes.alias("bytes"))
        spans_df = persist_result(
            merge_spans(_find_repeated_spans(texts_df, RepeatFinder(length), store))
        )
    annotated_df = join_document_results(indexed_df, spans_df, "left").withColumns(
        {"bytes": text_bytes, "spans": F.coalesce("spans", F.array())}
    )
    return unpack_rows(
        annotated_df,
        n_bytes=F.length("bytes").cast("long"),
        n_removed=covered_length(F.col("spans")),
        spans=F.col("spans"),
        kept=outside(F.col("bytes"), F.col("spans")).cast("binary"),
    )


def _find_repeated_spans(
    texts_df: DataFrame, finder: RepeatFinder, store: Materializer
) -> DataFrame:
    """Return `(row_id, begin, end)` spans that together cover all repeated windows."""
    levels = list(
        _iter_seed_levels(
            _find_candidate_chunks(texts_df, finder, store), finder, store
        )
    )
    locations_df, mergeable_df, skewed_df = (
        reduce(DataFrame.union, dfs) for dfs in zip(*levels)
    )

    total_bytes = mergeable_df.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(math.ceil(total_bytes / BUCKET_BYTES), 1)
    sharded_df = mergeable_df.select(
        F.pmod(F.xxhash64("anchor"), F.lit(num_buckets)).alias("bucket"),
        F.pmod(F.xxhash64("digest"), F.lit(SHARDS_PER_BUCKET)).alias("shard"),
        *("digest", "weight", "bytes"),
    )
    transforms_df = sharded_df.groupBy("bucket", "shard").applyInArrow(
        lambda chunks: finder.transform_shard(chunks), SHARD_SCHEMA
    )
    repeats_df = transforms_df.groupBy("bucket").applyInArrow(
        lambda shards: finder.merge_shards(shards), REPEATS_SCHEMA
    )
    # Only one occurrence of each skewed chunk was re-split. If it has duplicates, the entire chunk
    # is a repeat.
    duplicates_df = skewed_df.filter("weight > 1").select("digest", F.lit(0), "size")
    return locations_df.join(store(repeats_df.union(duplicates_df)), "digest").select(
        "row_id",
        *((F.col("start") + F.col(name)).alias(name) for name in ("begin", "end")),
    )


def _find_candidate_chunks(
    texts_df: DataFrame, finder: RepeatFinder, store: Materializer
) -> DataFrame:
    """Return the chunks whose anchor occurs more than once, as only these can contain a repeat.

    Only anchors and offsets are shuffled to find them, and their bytes are joined in afterwards.
    """
    boundaries_df = store(
        texts_df.select(
            "row_id", F.inline(_chunk_boundaries(finder, finder.seed_lengths[0]))
        )
    )
    anchor_counts_df = boundaries_df.groupBy("anchor").agg(
        F.sum(1 + F.col("recurs").cast("int")).alias("uses")
    )
    candidates_df = store(
        boundaries_df.join(
            store(anchor_counts_df.filter("uses > 1").select("anchor")),
            "anchor",
            "left_semi",
        )
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("offset", "size", "anchor"))).alias(
                "cuts"
            )
        )
    )
    initial_columns = {"start": F.lit(0).cast("long"), "weight": F.lit(1).cast("long")}
    return _explode_chunks(
        join_document_results(texts_df, candidates_df).withColumns(initial_columns),
        F.col("cuts"),
    )


def _iter_seed_levels(
    chunks_df: DataFrame, finder: RepeatFinder, store: Materializer
) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Yield (chunk locations, distinct chunks to merge, skewed chunks) for increasing seed lengths.

    Identical chunks are deduplicated before merging, with their count stored in `weight`. The
    longest seeds are full windows, so the last level has no skewed chunks.
    """
    for next_seed_length in (*finder.seed_lengths[1:], None):
        chunks_df = store(chunks_df)
        locations_df = chunks_df.select("digest", "row_id", "start")
        distinct_df = store(
            chunks_df.groupBy("anchor", "digest", "size")
            .agg(
                F.sum("weight").alias("weight"),
                F.min(F.struct("row_id", "start")).alias("place"),
                F.first("bytes").alias("bytes"),
            )
            .select("anchor", "digest", "size", "weight", "place.*", "bytes")
        )
        chunk_counts_df = distinct_df.groupBy("anchor").count()
        skewed_anchors_df = store(
            chunk_counts_df.filter(F.col("count") > PIECES_PER_ANCHOR).select("anchor")
        )
        num_skewed_anchors = skewed_anchors_df.count() if next_seed_length else 0
        if not num_skewed_anchors:
            yield locations_df, distinct_df, distinct_df.limit(0)
            return
        skewed_anchors_df = broadcast_if_small(skewed_anchors_df, num_skewed_anchors)
        skewed_df = distinct_df.join(skewed_anchors_df, "anchor", "left_semi")
        yield locations_df, distinct_df.join(
            skewed_anchors_df, "anchor", "left_anti"
        ), skewed_df
        chunks_df = _explode_chunks(
            skewed_df, _chunk_boundaries(finder, next_seed_length)
        )


def _chunk_boundaries(finder: RepeatFinder, seed_length: int) -> Column:
    def split_texts(texts: pa.Array) -> pa.Array:
        return finder.cut(texts, seed_length)

    return F.arrow_udf(split_texts, CHUNKS_SCHEMA)("bytes")


def _explode_chunks(segments_df: DataFrame, boundaries: Column) -> DataFrame:
    """Explode segments with `row_id`, `start`, `weight` and `bytes` into one row per chunk."""
    chunks_df = segments_df.select(
        "row_id", "start", "weight", "bytes", F.inline(boundaries)
    ).select(
        *("row_id", "weight", "anchor", "size"),
        (F.col("start") + F.col("offset")).alias("start"),
        F.substring("bytes", F.col("offset") + 1, F.col("size")).alias("bytes"),
    )
    return chunks_df.withColumn(
        "digest", F.substring(F.unhex(F.sha2("bytes", 256)), 1, 16)
    )
