"""Byte-level BPE that encodes each distinct word of a corpus once.

All pre-tokens, here called words, are deduplicated into a lexicon and BPE-encoded there. Their
token ids are then joined back to the documents in two ways. The most frequent words, which would be
hot keys, are broadcast. All others are exploded with their positions and shuffle-joined to the
lexicon.
"""

import base64
import heapq
import os
from collections.abc import Iterable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import (
    binary_array,
    byte_view,
    limit_batch_size,
    lengths_to_offsets,
)
from feedgauge.llm.corpus import pack_rows, unpack_rows, sanitize_text
from feedgauge.llm.pretokens import pretokenize
from feedgauge.llm.workspace import persist_result, workspace

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

# Together these cap the broadcast at 90 MB; typical words need a fifth of that.
MAX_FREQUENT_WORDS = 1 << 19
MAX_FREQUENT_WORD_BYTES = 32

TOKEN_IDS_TYPE = pa.list_(pa.int32())

Ranks = Mapping[bytes, int]


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read the token-to-id mapping from a `.tiktoken` file, by default in `TOKENIZER_DIR`."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def encode_documents(
    documents_df: DataFrame,
    ranks: Ranks,
    max_frequent_words: int = MAX_FREQUENT_WORDS,
    verify: bool = False,
    place: Column | None = None,
) -> DataFrame:
    """Add `token_ids`, the encoding of the whole `text` without special tokens.

    A null or empty text has no ids. Rows are joined to their words on `doc_id` and a hash of the
    text, so null ids, duplicate ids and duplicate rows are all encoded correctly.
    `max_frequent_words` limits the broadcast size and has no effect on the result. Invalid UTF-8
    is replaced with U+FFFD.

    With `verify`, the same tasks also decode the ids, and a `round_trip` column reports whether the
    result matches the text.

    Duplicate rows are adjacent in the output, unless `place` gives each row a deterministic
    position. Rows are then hash-partitioned and sorted by it within each partition, so a shuffled
    epoch stays shuffled without another sort.
    """
    spark = documents_df.sparkSession
    join_keys = {
        **(
            {} if place is None else {"place": F.coalesce(place.cast("long"), F.lit(0))}
        ),
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
        "content": F.xxhash64(F.col("text").cast("string")),
    }
    packed_df = pack_rows(
        documents_df, **join_keys, text=sanitize_text(), is_null=F.col("text").isNull()
    )
    with workspace(spark) as store:
        lexicon_df = store(encode_distinct_words(documents_df, ranks))
        frequent_df, rare_df = _split_by_frequency(lexicon_df, max_frequent_words)
        table = frequent_df.toArrow().cast(
            pa.schema({"word": pa.binary(), "ids": TOKEN_IDS_TYPE})
        )
        columns = {name: table[name].combine_chunks() for name in table.column_names}
        frequent_bc = spark.sparkContext.broadcast(columns)
        exploded_df = packed_df.select(*join_keys, "text").mapInArrow(
            lambda batches: _extract_rare_words(batches, frequent_bc),
            ", ".join(
                [*(f"{key} bigint" for key in join_keys), "position int", "word binary"]
            ),
        )
        ordered_ids = F.sort_array(F.collect_set(F.struct("position", "ids")))["ids"]
        rare_ids_df = persist_result(
            exploded_df.join(rare_df, "word")
            .groupBy(*join_keys)
            .agg(ordered_ids.alias("rare_ids"))
        )

    tokens_bc = spark.sparkContext.broadcast(_build_token_table(ranks))

    def encode_batch(compressed: pa.Array, rare_ids: pa.Array) -> pa.Array:
        texts = _decompress_texts(compressed)
        ids = _assemble_token_ids(texts, rare_ids, frequent_bc.value)
        decoded = (
            _decode_batch(ids, tokens_bc.value)
            if verify
            else pa.nulls(len(ids), pa.binary())
        )
        round_trip = pc.equal(decoded, texts.view(pa.binary()))
        return pa.StructArray.from_arrays(
            [texts, ids, round_trip], names=["text", "ids", "intact"]
        )

    # Text dominates this shuffle, and zstd compresses it a third better than the shuffle codec.
    compressed_df = packed_df.select(
        *join_keys,
        "is_null",
        F.col("row").withField("text", F.lit("")).alias("row"),
        F.arrow_udf(_compress_texts, "binary")("text").alias("compressed"),
    )
    encode_udf = F.arrow_udf(
        encode_batch, "text string, ids array<int>, intact boolean"
    )
    joined_df = compressed_df.join(rare_ids_df.hint("merge"), list(join_keys), "left")
    return unpack_rows(
        joined_df.select(
            "row", "is_null", encode_udf("compressed", "rare_ids").alias("encoded")
        ),
        text=F.when(~F.col("is_null"), F.col("encoded.text")),
        token_ids=F.col("encoded.ids"),
        **({"round_trip": F.col("encoded.intact")} if verify else {}),
    )


def encode_distinct_words(documents_df: DataFrame, ranks: Ranks) -> DataFrame:
    """Build the lexicon: each distinct pre-token `word` with its count (`uses`) and token `ids`."""
    limit_batch_size(documents_df.sparkSession)
    ranks_bc = documents_df.sparkSession.sparkContext.broadcast(dict(ranks))

    def encode(words: pa.Array) -> pa.Array:
        local_ranks = ranks_bc.value
        return pa.array(
            [encode_word(word, local_ranks) for word in words.to_pylist()],
            TOKEN_IDS_TYPE,
        )

    counts_df = documents_df.select(sanitize_text()).mapInArrow(
        _count_words, "word binary, uses bigint"
    )
    words_df = counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
    return words_df.withColumn("ids", F.arrow_udf(encode, "array<int>")("word"))


def decode_tokens(df: DataFrame, ranks: Ranks) -> DataFrame:
    """Add `decoded`, the bytes of `token_ids`, using a broadcast id-to-bytes lookup table.

    The result is null if the list is null or contains a null or unknown id.
    """
    limit_batch_size(df.sparkSession)
    tokens_bc = df.sparkSession.sparkContext.broadcast(_build_token_table(ranks))

    def decode(id_lists: pa.Array) -> pa.Array:
        return _decode_batch(id_lists, tokens_bc.value)

    return df.withColumn("decoded", F.arrow_udf(decode, "binary")("token_ids"))


def encode_word(word: bytes, ranks: Ranks) -> list[int]:
    """BPE-encode a word by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    get_rank = ranks.get
    if (word_rank := get_rank(word)) is not None:
        return [word_rank]
    size = len(word)
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (r, i, i + 2)
        for i in range(size - 1)
        if (r := get_rank(word[i : i + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if not start < middle < end or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(word[prev_start[start] : end])) is not None:
            heapq.heappush(heap, (rank, prev_start[start], end))
        if end < size and (rank := get_rank(word[start : next_start[end]])) is not None:
            heapq.heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[word[start : next_start[start]]])
        start = next_start[start]
    return ids


def _split_by_frequency(
    lexicon_df: DataFrame, max_words: int
) -> tuple[DataFrame, DataFrame]:
    """Split the lexicon into up to `max_words` of the most frequent short words, and the rest."""
    freq_bucket = F.floor(8 * F.log2("uses"))
    is_eligible = (F.col("uses") > 1) & (F.length("word") <= MAX_FREQUENT_WORD_BYTES)
    cutoff, num_words = 0, 0
    for bucket, count in sorted(
        lexicon_df.filter(is_eligible).groupBy(freq_bucket).count().collect()
    )[::-1]:
        num_words += count
        if num_words > max_words:
            cutoff = bucket
            break
    is_frequent = is_eligible & (freq_bucket > cutoff)
    return lexicon_df.filter(is_frequent).drop("uses"), lexicon_df.filter(
        ~is_frequent
    ).drop("uses")


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, _ = pretokenize(batch.column(0))
        yield pa.record_batch(pc.value_counts(words).flatten(), ["word", "uses"])


def _extract_rare_words(
    batches: Iterable[pa.RecordBatch], frequent_bc: Broadcast
) -> Iterator[pa.RecordBatch]:
    frequent_words = frequent_bc.value["word"]
    for batch in batches:
        words, bounds = pretokenize(batch["text"])
        rare_idx = np.flatnonzero(
            ~pc.is_in(words, frequent_words).to_numpy(zero_copy_only=False)
        )
        row_idx = np.searchsorted(bounds, rare_idx, "right") - 1
        yield pa.record_batch(
            {
                **{
                    key: batch[key].take(row_idx)
                    for key in batch.column_names
                    if key != "text"
                },
                "position": (rare_idx - bounds[row_idx]).astype(np.int32),
                "word": words.take(rare_idx),
            }
        )


def _assemble_token_ids(
    texts: pa.Array, rare_ids: pa.Array, frequent_lookup: dict[str, pa.Array]
) -> pa.Array:
    """Build each text's token ids: look up frequent words and fill in `rare_ids` in order."""
    words, bounds = pretokenize(texts)
    indices = (
        pc.index_in(words, frequent_lookup["word"]).fill_null(-1).to_numpy().copy()
    )
    rare_word_ids = rare_ids.flatten().cast(TOKEN_IDS_TYPE)
    indices[indices < 0] = len(frequent_lookup["word"]) + np.arange(len(rare_word_ids))
    ids_by_word = pa.concat_arrays([frequent_lookup["ids"], rare_word_ids]).take(
        indices
    )
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(bounds), ids_by_word.values
    )


def _build_token_table(ranks: Ranks) -> pa.Array:
    """Build an id-to-bytes lookup table with a trailing null entry for unknown ids."""
    tokens: list[bytes | None] = [None] * (max(ranks.values()) + 2)
    for token, rank in ranks.items():
        tokens[rank] = token
    return pa.array(tokens, pa.binary())


def _decode_batch(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    ids = np.clip(id_lists.flatten().fill_null(-1).to_numpy(), -1, len(token_table) - 1)
    tokens = token_table.take(ids % len(token_table))
    bounds = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    unknown_idx = np.flatnonzero(tokens.is_null().to_numpy(zero_copy_only=False))
    is_valid = pc.and_(
        id_lists.is_valid(), np.diff(np.searchsorted(unknown_idx, bounds)) == 0
    )
    data, offsets = byte_view(tokens)
    return pc.if_else(is_valid, binary_array(data, offsets[bounds]), None)


def _compress_texts(texts: pa.Array) -> pa.Array:
    compress = zstandard.ZstdCompressor().compress
    return pa.array(map(compress, texts.cast(pa.binary()).to_pylist()), pa.binary())


def _decompress_texts(compressed: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(map(decompress, compressed.to_pylist()), pa.binary()).view(
        pa.string()
    )
