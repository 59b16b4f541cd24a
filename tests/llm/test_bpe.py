"""Tests for byte-level BPE, using tiktoken as the reference, and for its perfect hash."""

import base64
import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from callgauge.llm import defaults, jobs
from callgauge.llm.bpe import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
    merge_bytes,
)
from callgauge.llm.perfect_hash import PerfectHash
from tests.llm.support import TEXT_SCHEMA, generate_text, read_sample_rows
from tests.support import assert_rows_equal, get_data_dir, physical_plan, to_tuples

SINGLE_BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}
ASSIGNED_UNICODE_TEXT = st.text(
    st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from(" \n's1")
)


@pytest.fixture(scope="module")
def vocabulary(spark):
    return defaults.load_default_vocabulary(spark)


@pytest.fixture(scope="module")
def library():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], defaults.VOCABULARY_FILE)
        .read_text()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(str.split, lines)
    }
    encoding = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@settings(deadline=None)
@given(
    st.lists(st.binary(max_size=5), min_size=1, unique=True),
    st.lists(st.binary(max_size=5)),
)
def test_perfect_hash_finds_only_known_keys(keys, probe_keys):
    indices = PerfectHash(pa.array(keys)).find(pa.array(keys + probe_keys))
    assert indices.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = SINGLE_BYTE_VOCAB | {b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 259}
    assert merge_bytes(b"abcab", ranks) == [259, 257]
    assert merge_bytes(b"aaa", ranks) == [258, ord("a")]


def test_matches_whole_token_unreachable_by_merges():
    ids = Vocabulary(SINGLE_BYTE_VOCAB | {b"xyz": 256}).encode(
        pa.array(["xyz", "xyzz"])
    )
    assert ids.to_pylist() == [[256], list(b"xyzz")]


def test_vocabulary_requires_all_single_byte_tokens():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(ASSIGNED_UNICODE_TEXT, max_size=4))
def test_encoding_matches_tiktoken(vocabulary, library, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_edge_case_rows_round_trip_without_shuffle(frame, vocabulary, library):
    texts = [
        None,
        "",
        " ",
        "a\0b <|endoftext|>  \n\x1c\xa0 I'LL 😀",
        "ab" * 9000,
        "same",
        "same",
    ]
    rows = [(None, text, 1, 2) for text in [*texts, generate_text(300_000, 1)]]
    docs = frame(f"{TEXT_SCHEMA}, token_ids int, decoded int", rows)
    round_trip_df = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    expected = [(library(text or ""), (text or "").encode()) for _, text, *_ in rows]
    assert to_tuples(round_trip_df.select("token_ids", "decoded")) == expected
    assert "Exchange" not in physical_plan(round_trip_df)
    assert (
        to_tuples(decode_ids(encode_texts(docs.limit(0), vocabulary), vocabulary)) == []
    )


def test_unknown_ids_decode_to_replacement_characters(frame, vocabulary, library):
    token_ids_df = frame(
        "token_ids array<bigint>", [(None,), ([*library("a"), None, -1, 2**40],)]
    )
    decoded_df = decode_ids(token_ids_df, vocabulary).select("decoded")
    assert to_tuples(decoded_df) == [(b"",), ("a���".encode(),)]


def test_token_round_trip_job_on_sample_data(spark, library):
    def build_expected_row(doc):
        ids = library(doc["text"])
        hash_inputs = ",".join(map(str, ids)), doc["text"]
        return (
            doc["doc_id"],
            len(ids),
            *(hashlib.sha256(t.encode()).hexdigest() for t in hash_inputs),
        )

    result = jobs.token_round_trip(spark, get_data_dir("sf0.001"))
    assert_rows_equal(result, map(build_expected_row, read_sample_rows("documents")))
