"""Queries that run each operator with default parameters on a full table in a data directory."""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgauge.llm.batches import lengths_to_offsets
from feedgauge.llm.bpe import decode_tokens, encode_documents, read_ranks
from feedgauge.llm.corpus import read_corpus
from feedgauge.llm.language_id import identify_languages, train_language_models
from feedgauge.llm.mixing import mix_sources
from feedgauge.llm.near_dedup import near_duplicate_classes
from feedgauge.llm.neighbours import nearest_neighbours
from feedgauge.llm.suffix_dedup import remove_repeats

FOLDS, HELD_OUT_FOLD = 4, 2


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest to each one whose id is divisible by 100."""
    embeddings_df = read_corpus(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings_df, embeddings_df.filter(F.col("vec_id") % 100 == 0)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_corpus(spark, data_dir))


def token_round_trip(
    spark: SparkSession, data_dir: str, *, ranks_file: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    ranks = read_ranks(ranks_file)
    encoded_df = encode_documents(
        read_corpus(spark, data_dir).select("doc_id", "text"), ranks
    )
    return decode_tokens(encoded_df, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.arrow_udf(_id_digests, "string")("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, excluding the `held_out` quarter from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    documents_df = read_corpus(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    )
    predictions_df = identify_languages(
        documents_df, train_language_models(documents_df.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on 200-byte repeats and a digest of the remaining bytes."""
    return remove_repeats(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        *("doc_id", "n_bytes", "n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicate_classes(read_corpus(spark, data_dir).select("doc_id", "text"))


def _id_digests(lists: pa.Array) -> pa.Array:
    """Return the SHA-256 of each list of ids, serialized as little-endian uint32."""
    ids = lists.flatten().to_numpy().astype("<u4")
    offsets = lengths_to_offsets(lists.value_lengths().to_numpy())
    digests = [
        hashlib.sha256(ids[lo:hi]).hexdigest() for lo, hi in zip(offsets, offsets[1:])
    ]
    return pa.array(digests, pa.string())
