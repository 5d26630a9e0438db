import hashlib
import struct
import unicodedata

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from feedgauge.llm import bpe
from feedgauge.llm.corpus import file_row_index
from feedgauge.llm.pretokens import PATTERN, pretokenize
from feedgauge.llm.queries import token_round_trip
from tests.llm.corpora import EDGE_CASE_ROWS, assert_columns_preserved, documents

EDGE_CASE_TEXT = st.text(
    " \n\t\u00a0\u3000\x1c\x85'strevmldSé漢1²!\u0301\U0001f600", max_size=14
)


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks()


@pytest.fixture(scope="module")
def library_encode(ranks):
    encoding = tiktoken.Encoding(
        "own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(max_examples=1000)
@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=5))
def test_pretokenize_matches_regex(texts):
    words, offsets = pretokenize(pa.array(texts))
    actual = [
        [word.decode() for word in words[lo:hi].to_pylist()]
        for lo, hi in zip(offsets, offsets[1:])
    ]
    assert actual == [regex.findall(PATTERN, text) for text in texts]


def test_encoding_matches_tiktoken_across_unicode_scripts(ranks, library_encode):
    code_points = [*range(0x3100), *range(0x3100, 0x110000, 37)]
    assigned_chars = [
        chr(code)
        for code in code_points
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    text = (
        "".join(f"{char}'s  {char} " for char in assigned_chars)
        + "it'll <|endoftext|> "
        + "ab" * 999
    )
    words, _ = pretokenize(pa.array([text]))
    ids = [
        token_id
        for word in words.to_pylist()
        for token_id in bpe.encode_word(word, ranks)
    ]
    assert ids == library_encode(text)


def test_sample_round_trips_and_matches_tiktoken_ids(
    spark, sample_dir, sample_documents, library_encode
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        ids = library_encode(text)
        digests = (
            hashlib.sha256(x)
            for x in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        return doc_id, len(ids), *(digest.hexdigest() for digest in digests)

    rows = sorted(token_round_trip(spark, sample_dir).collect())
    assert rows == sorted(
        build_expected_row(doc_id, row["text"])
        for doc_id, row in sample_documents.items()
    )


def test_encode_distinct_words_returns_one_row_per_word(spark, ranks, library_encode):
    rows = bpe.encode_distinct_words(
        documents(spark, ["to be to be", "to go"]), ranks
    ).collect()
    assert sorted((row.word, row.uses) for row in rows) == [
        (b" be", 2),
        (b" go", 1),
        (b" to", 1),
        (b"to", 2),
    ]
    assert all(row.ids == library_encode(row.word.decode()) for row in rows)


@pytest.mark.parametrize("frequent_words", [0, 100, bpe.MAX_FREQUENT_WORDS])
def test_edge_cases_round_trip_for_any_broadcast_size(
    odd_documents, ranks, library_encode, frequent_words
):
    encoded = bpe.encode_documents(odd_documents, ranks, frequent_words, verify=True)
    rows = bpe.decode_tokens(encoded, ranks).collect()
    assert sorted((row[:4] for row in rows), key=str) == sorted(EDGE_CASE_ROWS, key=str)
    for row in rows:
        assert row.token_ids == library_encode(row.text or "")
        assert row.decoded == (row.text or "").encode() and row.round_trip
    assert_columns_preserved(rows, "token_ids")


def test_encoding_does_not_cluster_duplicate_rows(
    spark, tmp_path, ranks, library_encode
):
    epoch = [
        (doc_id, f"text number {doc_id}", "en", "web")
        for _ in range(4)
        for doc_id in range(100)
    ]
    documents(spark, epoch).coalesce(1).write.parquet(f"{tmp_path}/epoch")
    epoch_df = spark.read.parquet(f"{tmp_path}/epoch").select("doc_id", "text")
    rows = bpe.encode_documents(
        epoch_df, ranks, 0, place=file_row_index(epoch_df)
    ).collect()
    assert sorted(rows) == sorted(
        (doc_id, text, library_encode(text)) for doc_id, text, *_ in epoch
    )
    assert (
        sum(row.doc_id == next_row.doc_id for row, next_row in zip(rows, rows[1:])) < 20
    )


def test_file_row_index_is_none_for_non_parquet_sources(spark, tmp_path):
    df = documents(spark, ["one text"])
    df.write.json(f"{tmp_path}/lines")
    assert file_row_index(df) is None
    assert file_row_index(spark.read.json(f"{tmp_path}/lines")) is None


def test_unknown_ids_decode_to_null(spark, ranks):
    id_lists = [
        [ranks[b"a"], ranks[b"\xc3"]],
        [],
        None,
        [0, None],
        [-7],
        [0, 10**6],
        [ranks[b"b"]],
    ]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    actual = [row.decoded for row in bpe.decode_tokens(df, ranks).collect()]
    assert actual == [b"a\xc3", b"", None, None, None, None, b"b"]


def test_empty_input_returns_no_rows(no_documents, ranks):
    assert (
        bpe.decode_tokens(bpe.encode_documents(no_documents, ranks), ranks).collect()
        == []
    )
