"""Test that byte-level BPE matches tiktoken and round-trips losslessly."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platemap.llm import bpe, queries
from platemap.llm.inputs import read_table, load_default_vocabulary
from platemap.llm.perfect_hash import PerfectHash
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, table

BYTES = [bytes([byte]) for byte in range(256)]


def two_letter_bytes(min_size, max_size):
    return st.text("ab", min_size=min_size, max_size=max_size).map(str.encode)


def make_reference_encoder(vocabulary, pattern=bpe.SPLIT_PATTERN):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


@given(st.sets(st.integers(0, 2**64 - 1) | st.integers(0, 300), max_size=300))
def test_perfect_hash_finds_every_key(keys):
    keys = np.array(list(keys), np.uint64)
    assert PerfectHash(keys).find(keys).tolist() == list(range(len(keys)))


@settings(deadline=None, max_examples=80)
@given(
    st.lists(two_letter_bytes(2, 5), unique=True),
    st.lists(
        two_letter_bytes(1, 40) | two_letter_bytes(120, 200), min_size=1, max_size=8
    ),
)
def test_merges_match_tiktoken_for_arbitrary_ranks(tokens, pieces):
    """Arbitrary ranks cover ties between merge positions and tokens unreachable by merging."""
    vocabulary = bpe.Vocabulary(
        {token: rank for rank, token in enumerate(BYTES + tokens)}
    )
    encode = make_reference_encoder(vocabulary, ".+")
    assert vocabulary.encode(pa.array(pieces)).to_pylist() == [
        encode(p.decode()) for p in pieces
    ]


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    all_characters = [
        chr(code) for code in range(0x110000) if not 0xD800 <= code < 0xE000
    ]
    rows = [
        (1, "I'll say it's 12,345 <|endoftext|>  \n\n\tDON'T  "),
        (2, "ab" * 50_000 + " " * 5000 + "東京" * 9000),
        (3, "".join(f"{character}'s " for character in all_characters[:0x34000])),
        (
            4,
            "".join(
                f"a {space} {space}{space}b"
                for space in all_characters
                if space.isspace()
            ),
        ),
        *EDGE_CASE_ROWS,
    ]
    encoded = bpe.encode(table(spark, rows), vocabulary)
    result = encoded.withColumn("decoded", bpe.decode(F.col("ids"), vocabulary))
    encode = make_reference_encoder(vocabulary)
    expected = to_multiset(
        (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
    )
    assert [doc_id for doc_id, *_ in to_multiset(result) - expected] == []
    assert result.count() == len(rows)


def test_invalid_utf8_decodes_to_replacement_character(spark, vocabulary):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    decoded = bpe.encode(docs, vocabulary).select(bpe.decode(F.col("ids"), vocabulary))
    assert decoded.first()[0] == "a�b".encode()


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [([],), (None,), ([-1],), ([1, 10**6],), ([1, None],)]
    ids = spark.createDataFrame(rows, "ids array<int>")
    assert ids.select(bpe.decode(F.col("ids"), vocabulary)).collect() == [
        (b"",),
        *[(None,)] * 4,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert bpe.encode(table(spark, []), vocabulary).collect() == []


def test_bpe_round_trip_job_matches_tiktoken(spark, medium_dir, vocabulary):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_reference_encoder(vocabulary)
    assert to_multiset(queries.bpe_round_trip(spark, medium_dir)) == to_multiset(
        (
            doc_id,
            len(ids := encode(text)),
            digest(",".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text, *_ in read_table(spark, medium_dir, "documents").collect()
    )
