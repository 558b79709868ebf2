"""Tests that the prefix-table encoder and the decoder match the sentencepiece library."""

import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import (
    assert_conflicting_columns_unchanged,
    documents,
    make_edge_case_rows,
    read_sample_rows,
)
from tillsight.llm import jobs, pieces

TEXT_FRAGMENTS = [
    "the",
    "in",
    "a",
    " ",
    "    ",
    "\n",
    "\r",
    "\0",
    "▁",
    "<s>",
    "=",
    "é",
    "😀",
    "𒀀",
    "語",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL)
    )


@pytest.fixture(scope="module")
def model():
    return pieces.load_model()


@pytest.fixture(scope="module")
def coders(model):
    return pieces.Encoder(model), pieces.Decoder(model)


@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
@settings(deadline=None, max_examples=300)
def test_encoder_matches_sentencepiece(library, coders, texts):
    assert coders[0].encode(pa.array(texts)).to_pylist() == library.encode(texts)


@given(
    st.lists(
        st.integers(0, 2) | st.integers(0, 262) | st.integers(0, 31_999), max_size=8
    )
)
@settings(deadline=None, max_examples=1000)
def test_decoder_matches_sentencepiece(library, coders, ids):
    (text,) = coders[1].decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist()
    assert text == library.decode(ids)


def test_merge_ties_resolve_left_to_right(library, coders):
    texts = [f"a{' ' * count}b" for count in range(80)] + ["a" * 50_000, " " * 5000]
    assert coders[0].encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_edge_case_rows_round_trip(spark, library, model):
    actual = pieces.decode(
        pieces.encode(documents(spark, make_edge_case_rows()), model), model
    ).collect()
    assert len(actual) == len(make_edge_case_rows())
    assert all(row.ids == library.encode(row.text or "") for row in actual)
    assert all(row.decoded == (row.text or "") for row in actual)
    assert_conflicting_columns_unchanged(actual)


def test_handles_invalid_utf8_null_ids_and_empty_input(spark, model):
    # The text is deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT CAST(X'61FF' AS string) AS text")
    assert pieces.round_trip(invalid_utf8_df, model).first().decoded == "a�"
    null_ids_df = spark.createDataFrame([(None,), ([None],)], "ids array<int>")
    assert [row.decoded for row in pieces.decode(null_ids_df, model).collect()] == [
        "",
        "",
    ]
    assert pieces.round_trip(documents(spark, []), model).collect() == []


def test_round_trip_job_hashes_match_sentencepiece(spark, small_dir, library):
    def build_expected_row(row: dict) -> tuple:
        ids = library.encode(row["text"])
        texts = ",".join(map(str, ids)), library.decode(ids)
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    actual = sorted(map(tuple, jobs.piece_round_trips(spark, small_dir).collect()))
    assert actual == sorted(
        map(build_expected_row, read_sample_rows(small_dir, "documents"))
    )
