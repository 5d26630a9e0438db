import random
import string
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedgauge.llm.language_id import (
    identify_languages,
    filter_known_languages,
    train_language_models,
)
from feedgauge.llm.queries import language_predictions
from feedgauge.llm.suffix_automaton import Lanes, build_automaton_edges, count_phrases
from tests.llm.corpora import assert_columns_preserved, documents, generate_text


def reference_phrase_count(sample: str, text: str) -> int:
    phrase_count, phrase = 0, None
    for char in text:
        if phrase is not None and phrase + char in sample:
            phrase += char
        else:
            phrase_count, phrase = phrase_count + 1, char
    return phrase_count


@pytest.fixture(scope="module")
def languages(spark):
    """Models trained on imbalanced samples, one of them dominated by duplicates of one text."""
    rows = [(i, generate_text(i, 400), "en", "") for i in range(40)]
    rows += [(i, generate_text(i, 100, "de"), "de", "") for i in range(3)] + [
        (0, "ver ge", "de", "")
    ] * 999
    rows += [
        (0, "the", "tiny", ""),
        (0, "123", "digits", ""),
        (0, generate_text(0, 99, "ru"), None, ""),
    ]
    return train_language_models(documents(spark, rows), sample_bytes=1 << 15)


@settings(max_examples=200)
@given(
    st.text("abc", min_size=1, max_size=40),
    st.lists(st.text("abcd", max_size=40), min_size=1),
)
def test_phrase_counts_match_greedy_longest_match_reference(sample, texts):
    actual = count_phrases(
        build_automaton_edges(sample.encode()), Lanes.of([t.encode() for t in texts])
    )
    assert actual.tolist() == [reference_phrase_count(sample, text) for text in texts]


def test_predicts_held_out_documents_without_label_leakage(
    spark, sample_dir, sample_documents, tmp_path
):
    rows = sorted(language_predictions(spark, sample_dir).collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == len(sample_documents) and all(
        0 <= row.score <= 1 for row in rows
    )
    held_out = {row.doc_id: row.lang_pred for row in rows if row.held_out}
    num_correct = sum(
        sample_documents[doc_id]["lang"] == lang for doc_id, lang in held_out.items()
    )
    assert num_correct >= 0.97 * len(held_out)

    corrupted_lang = F.when(F.col("doc_id").isin(*held_out), "xx").otherwise(
        F.col("lang")
    )
    df = spark.read.parquet(f"{sample_dir}/documents.parquet").withColumn(
        "lang", corrupted_lang
    )
    df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted(language_predictions(spark, str(tmp_path)).collect()) == rows


def test_training_samples_are_capped_and_require_letters_and_a_label(languages):
    sizes = {language.name: language.size for language in languages}
    assert list(sizes) == ["de", "en", "tiny"]
    assert sizes["de"] > 2000 and 25_000 < sizes["en"] <= (1 << 15) * 1.01


def test_prediction_uses_full_text_not_just_prefix(spark, languages):
    texts = [
        f"{generate_text('a', 200)} {generate_text('b', 600, 'de')}",
        f"{generate_text('c', 200, 'de')} {generate_text('d', 900)}",
    ]
    rows = identify_languages(documents(spark, texts), languages).collect()
    assert [row.lang_pred for row in rows] == ["de", "en"]


def test_filter_keeps_only_known_languages(spark, languages):
    noise = "".join(random.Random(0).choices(string.ascii_lowercase, k=500))
    texts = [
        generate_text("x", 50, "de"),
        "Thing.",
        generate_text("y", 50, "ru"),
        noise,
        "12 + 3",
        "",
        None,
    ]
    rows = filter_known_languages(documents(spark, texts), languages).collect()
    assert [(row.doc_id, row.lang) for row in rows] == [(0, "de"), (1, "en")]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    models = train_language_models(odd_documents)
    rows = identify_languages(odd_documents, models).collect()
    assert {(r.doc_id, r.score) for r in rows if r.lang_pred == "und"} == {
        (1, 0),
        (2, 0),
        (3, 0),
    }
    assert [
        row.lang_pred for row in rows if row.doc_id in (4, None)
    ] == "en en de en en".split()
    assert_columns_preserved(rows, "score")
    assert_columns_preserved(filter_known_languages(odd_documents, models).collect())
    assert train_language_models(no_documents) == []
    assert identify_languages(no_documents, models).collect() == []
    assert {
        row.lang_pred for row in identify_languages(odd_documents, []).collect()
    } == {"und"}
