"""Language identification by cross-parsing (Ziv and Merhav 1993).

A text is greedily parsed, left to right, into the longest phrases found in a language sample.
Encoding a phrase costs the logarithm of the sample size, so the phrase count gives an estimate of
the text's cross entropy. The predicted language is the one that encodes it in the fewest bits.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedgauge.llm.batches import limit_batch_size
from feedgauge.llm.corpus import pack_rows, unpack_rows, sanitize_text
from feedgauge.llm.suffix_automaton import Lanes, build_automaton_edges, count_phrases
from feedgauge.llm.workspace import workspace
from feedgauge.operators.partitioning import repartition_across_cores

UNDETERMINED = "und"
SAMPLE_CHUNK_BYTES = 512
MAX_LANGUAGES = 256

# Below this score, phrases average under two bytes, which is no better than random letters.
MIN_SCORE = 0.5


class LanguageModel(NamedTuple):
    """Suffix automaton built from a sample of `size` bytes, stored as one row per edge."""

    name: str
    size: int
    edges: np.ndarray


def train_language_models(
    labelled: DataFrame, sample_bytes: int = 1 << 17
) -> list[LanguageModel]:
    """Build an automaton for each `lang` from at most `sample_bytes` of its `text`.

    Texts are split into chunks and hashed into as many slots as fit in the sample. Each slot keeps
    the chunk with the smallest hash, so duplicates and row order do not affect the result.
    Rows without a `lang` or without letters add no training data. A model uses at most 36 bytes
    per sampled byte. To bound the broadcast size, more than `MAX_LANGUAGES` labels raise ValueError.
    """
    texts = labelled.filter(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string").alias("lang"),
        sanitize_text().cast("binary").alias("bytes"),
    )
    starts = F.sequence(F.lit(1), F.length("bytes") + 1, F.lit(SAMPLE_CHUNK_BYTES))
    chunk_array = F.transform(
        starts, lambda start: F.substring("bytes", start, SAMPLE_CHUNK_BYTES)
    )
    chunks = texts.select("lang", F.explode(chunk_array).alias("piece"))
    chunks = chunks.withColumn("draw", F.xxhash64("piece"))

    slot = F.pmod("draw", F.lit(max(sample_bytes // SAMPLE_CHUNK_BYTES, 1))).alias(
        "slot"
    )
    with workspace(labelled.sparkSession) as store:
        min_hashes = store(
            chunks.groupBy("lang", slot).agg(F.min("draw").alias("draw"))
        )
        if min_hashes.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        sample = chunks.join(F.broadcast(min_hashes), ["lang", "draw"], "left_semi")
        sample = sample.select(
            "lang", _normalize_text(sanitize_text("piece")).alias("letters")
        ).distinct()
        by_language = repartition_across_cores(sample, ["lang"]).groupBy("lang")
        automata = by_language.applyInArrow(
            _build_automaton, "lang string, size int, edges binary"
        )
        return [
            LanguageModel(lang, size, np.frombuffer(edges, np.int32).reshape(-1, 3))
            for lang, size, edges in sorted(automata.collect())
        ]


def identify_languages(
    documents: DataFrame, languages: Sequence[LanguageModel]
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`, using the full `text` as the only input.

    The score, from 0 to 1, is the fraction of bytes that extend a phrase of the predicted language.
    Ties go to the language listed first. Texts that are null or have no letters get `und` with
    score 0, as do all texts if `languages` is empty. Rows are scored independently, with no shuffle.
    """
    limit_batch_size(documents.sparkSession)
    broadcast_models = documents.sparkSession.sparkContext.broadcast(
        [tuple(model) for model in languages]
    )

    def predict(texts: pa.Array) -> pa.Array:
        return _predict_languages(
            texts.to_pylist(),
            [LanguageModel(*fields) for fields in broadcast_models.value],
        )

    schema = "lang string, score double, bits double"
    prediction = F.arrow_udf(predict, schema)(_normalize_text(sanitize_text()))
    return unpack_rows(
        pack_rows(documents, found=prediction),
        lang_pred=F.col("found.lang"),
        score=F.col("found.score"),
        bits_per_byte=F.col("found.bits"),
    )


def filter_known_languages(
    documents: DataFrame,
    languages: Sequence[LanguageModel],
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents identified as one of `languages` and set `lang` to the prediction."""
    predictions = identify_languages(
        pack_rows(documents, text=F.col("text")), languages
    )
    is_known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    labelled = unpack_rows(predictions, lang=F.when(is_known, F.col("lang_pred")))
    # Drop rows with explode: a filter would be pushed down and evaluate the prediction UDF twice.
    return labelled.withColumn("lang", F.explode(F.array_compact(F.array("lang"))))


def has_letter(text: Column) -> Column:
    """Check whether a text contains a letter in any script, as required to identify its language."""
    return text.rlike(r"\p{L}")


def _normalize_text(text: Column) -> Column:
    """Return lowercase words surrounded by spaces, as bytes; empty if the text has no letters."""
    padded = F.concat(F.lit(" "), F.lower(text), F.lit(" "))
    normalized = F.regexp_replace(padded, r"[^\p{L}\p{M}]+", " ")
    return F.when(has_letter(text), normalized).otherwise("").cast("binary")


def _build_automaton(sample: pa.Table) -> pa.Table:
    text = b"".join(sorted(sample["letters"].to_pylist()))
    columns = {
        "lang": sample["lang"][:1],
        "size": pa.array([len(text)], pa.int32()),
        "edges": pa.array([build_automaton_edges(text).tobytes()], pa.binary()),
    }
    return pa.table(columns).slice(0, 1 if text else 0)


def _predict_languages(
    texts: list[bytes], languages: Sequence[LanguageModel]
) -> pa.StructArray:
    lengths = np.array([len(text) for text in texts])
    lanes = Lanes.of(texts)
    labels = np.full(len(texts), UNDETERMINED, object)
    bits = np.full(len(texts), np.inf)
    scores = np.zeros(len(texts))
    for model in languages:
        phrase_counts = count_phrases(model.edges, lanes)
        # Each phrase is encoded as an offset into the sample or one of 256 literal bytes.
        cost = phrase_counts * math.log2(model.size + 256) / np.maximum(lengths, 1)
        is_better = (cost < bits) & (lengths > 0)
        labels[is_better], bits[is_better] = model.name, cost[is_better]
        scores[is_better] = 1 - (phrase_counts[is_better] - 1) / (
            lengths[is_better] - 1
        )
    columns = [
        pa.array(labels, pa.string()),
        pa.array(scores),
        pa.array(bits, mask=np.isinf(bits)),
    ]
    return pa.StructArray.from_arrays(columns, names=["lang", "score", "bits"])
