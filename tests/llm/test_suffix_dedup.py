"""Test the column-wise suffix array against a naive sort and deduplication against brute force."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platemap.llm import queries, suffix_array, suffix_dedup
from platemap.llm.inputs import read_table
from platemap.llm.suffix_dedup import remove_repeated_bytes
from platemap.llm.texts import byte_view
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    random_text,
    positions_to_spans,
    table,
)


def deduplicate_brute_force(rows, window):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(text):
        return [hash(text[pos : pos + window]) for pos in range(len(text) - window + 1)]

    counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    for doc_id, text in texts:
        starts = {
            pos
            for pos, window_hash in enumerate(hash_windows(text))
            if counts[window_hash] > 1
        }
        removed = {
            pos
            for start, end in positions_to_spans(starts)
            for pos in range(start, end + window - 1)
        }
        deduplicated = bytes(
            byte for pos, byte in enumerate(text) if pos not in removed
        )
        yield doc_id, len(text), positions_to_spans(removed), deduplicated


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from([0, 97, 98, 254]), max_size=14).map(bytes), max_size=7
    ),
    st.sampled_from([1, 3, 8, 1000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(strings, chunk_entries):
    data, offsets = byte_view(pa.array(strings, pa.binary()))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "CHUNK_ENTRIES", chunk_entries)
        chunks = list(suffix_array.sorted_suffixes(data, offsets))
    suffixes = sorted(
        (string[pos:], offset + pos, string[pos - 1] + 1 if pos else 0)
        for string, offset in zip(strings, offsets)
        for pos in range(len(string))
    )
    assert [entry for chunk in chunks for entry in chunk.tolist()] == [
        (
            preceding_symbol,
            len(os.path.commonprefix([suffix, prev_entry[0]])),
            suffix_offset,
        )
        for (suffix, suffix_offset, preceding_symbol), prev_entry in zip(
            suffixes, [(b"",), *suffixes]
        )
    ]


def test_cleans_up_temporary_files(tmp_path):
    data, offsets = byte_view(pa.array([b"banana"]))
    entries = np.concatenate(
        list(suffix_array.sorted_suffixes(data, offsets, str(tmp_path)))
    )
    assert entries["suffix"].tolist() == [5, 3, 1, 0, 4, 2]
    assert entries["common"].tolist() == [0, 1, 3, 0, 0, 2]
    assert not list(tmp_path.iterdir())


def test_removes_only_duplicates_of_at_least_400_bytes(spark, small_blocks):
    base = random_text("base", 600)
    passage = random_text("passage", 300)
    rows = [
        (1, f"<{passage[:400]}>"),
        (2, f"[{passage[:400]}]"),
        (3, f"<{passage[500:899]}>"),
        (4, f"[{passage[500:899]}]"),
        (5, passage[1000:1250]),
        (6, passage[1250:1500]),
        (7, passage[1000:1500]),
        (8, "é" + passage[1550:1949] + "-ũ" + passage[1550:1949]),
        *((20 + seed, replace_random_words(base, seed, 6)) for seed in range(5)),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeated_bytes(table(spark, rows)).collect()
    assert to_multiset(result) == to_multiset(deduplicate_brute_force(rows, 400))
    removed = {row.doc_id: row.removed for row in result}
    assert removed[1] == [(1, 401)] and removed[8] == [(1, 401), (403, 803)]
    assert removed[3] == removed[7] == []


@pytest.mark.parametrize("window", [1, 9, 14])
def test_binary_alphabet_texts_match_brute_force(spark, small_blocks, window):
    rng = random.Random(window)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(60)]
    result = remove_repeated_bytes(table(spark, rows), window)
    assert to_multiset(result) == to_multiset(deduplicate_brute_force(rows, window))


def test_redistributing_skewed_anchors_preserves_results(
    spark, small_blocks, monkeypatch
):
    monkeypatch.setattr(suffix_dedup, "CROWDED_OCTAVE", 1)
    rng = random.Random(0)
    passage = random_text("common", 100)

    def make_padding():
        return "".join(rng.choices("ab", k=rng.randrange(150)))

    rows = [
        (n, make_padding() + passage[: (390, 396, 520)[n % 3]] + make_padding())
        for n in range(90)
    ]
    rows += [(100 + n, "z" * 600) for n in range(3)]
    assert to_multiset(remove_repeated_bytes(table(spark, rows))) == to_multiset(
        deduplicate_brute_force(rows, 400)
    )


def test_empty_input_returns_empty_result(spark):
    result = remove_repeated_bytes(table(spark, []))
    assert (result.columns, result.count()) == (
        ["doc_id", "n_bytes", "removed", "kept"],
        0,
    )


def test_suffix_array_dedup_query_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    assert to_multiset(queries.suffix_array_dedup(spark, small_dir)) == to_multiset(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in deduplicate_brute_force(rows, 400)
    )
