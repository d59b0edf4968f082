"""Test prefix hashes against direct string comparison."""

from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from platemap.llm import fingerprints
from platemap.llm.fingerprints import (
    BINS,
    PREFIX_LENGTHS,
    SPAN,
    Powers,
    PrefixHashes,
    longest_common_extension,
    compare_versions,
    fingerprint,
)
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, random_text, table

# The Thue-Morse word and its complement have the same polynomial hash modulo any power of two.
THUE_MORSE = "".join("ab"[pos.bit_count() % 2] for pos in range(4096))


def extract_sample_hashes(signature):
    sample = signature.rpartition(":")[2]
    return [sample[pos : pos + 4] for pos in range(0, len(sample), 4)]


def expected_similarity(texts, signatures):
    """Compute the similarity of two texts from their common prefix, suffix and sampled hashes."""
    if texts[0] == texts[1]:
        return 1.0
    min_len, max_len = sorted(map(len, texts))
    affix_lengths = (
        len(commonprefix([text[::step] for text in texts])) for step in (1, -1)
    )
    affix_overlap = sum(
        PREFIX_LENGTHS[PREFIX_LENGTHS <= n].max(initial=0) for n in affix_lengths
    )
    bin_matches = [
        a == b
        for a, b in zip(*map(extract_sample_hashes, signatures))
        if {a, b} != {"ffff"}
    ]
    sampled_overlap = (
        sum(bin_matches)
        / max(sum(bin_matches) + len(bin_matches), 1)
        * (min_len + max_len)
    )
    return pytest.approx(
        min(max(affix_overlap, sampled_overlap), min_len, max_len - 1) / max_len,
        rel=1e-12,
    )


def compute_similarities(spark, pairs):
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    docs = spark.createDataFrame(indexed_pairs, ["doc_id", "text", "v"])
    return [row.v.likeness for row in sorted(compare_versions(docs, ["v"]).collect())]


@settings(deadline=None)
@given(st.lists(st.text("a\x00é🙂", max_size=9), min_size=1, max_size=3))
def test_span_hashes_match_iff_spans_are_equal(texts):
    hashes = PrefixHashes(pa.array(texts), Powers())
    joined = "".join(texts)
    starts, ends = np.triu_indices(len(joined) + 1)
    spans = [joined[start:end] for start, end in zip(starts, ends)]
    span_hashes = hashes.spans(starts, ends - starts).tolist()
    assert len(set(spans)) == len(set(span_hashes)) == len(set(zip(spans, span_hashes)))
    extensions = [
        len(commonprefix([joined[a:], joined[b:]])) for a, b in zip(starts, ends)
    ]
    assert hashes.extensions(starts, ends, len(joined) - ends).tolist() == extensions


def test_fingerprints_match_iff_texts_are_equal(spark):
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        THUE_MORSE,
        THUE_MORSE.translate({97: 98, 98: 97}),
    ]
    rows = fingerprint(table(spark, enumerate(texts))).collect()
    pairs = {(texts[row.doc_id] or "", row.fingerprint) for row in rows}
    assert len(pairs) == len(dict(pairs)) == len({row.fingerprint for row in rows})


def test_counts_characters_in_edge_case_rows(spark):
    lengths = fingerprint(table(spark, EDGE_CASE_ROWS)).select("doc_id", "n_chars")
    assert to_multiset(lengths) == to_multiset(
        (doc_id, len(text or "")) for doc_id, text in EDGE_CASE_ROWS
    )


def test_compare_versions_returns_prefix_suffix_and_similarity(spark):
    long_text = random_text("long", 200_000) + "🙂"
    pairs = [
        (None, ""),
        ("a", None),
        ("aa", "aaa"),
        ("abc", "xbc"),
        ("é🙂z", "é🙂"),
        (long_text, long_text),
    ]
    pairs += [
        (long_text, long_text[:pos] + "?" + long_text[pos + 1 :])
        for pos in (1, 9, 1000, 900_000)
    ]
    indexed_pairs = [(n, *pair) for n, pair in enumerate(pairs)]
    docs = spark.createDataFrame(indexed_pairs, ["doc_id", "text", "v"])
    rows = compare_versions(docs, ["v"]).collect()
    assert to_multiset(row[:3] for row in rows) == to_multiset(fingerprint(docs))
    for row in rows:
        left, right = (text or "" for text in pairs[row.doc_id])
        prefix = len(commonprefix([left, right]))
        suffix = len(commonprefix([left[prefix:][::-1], right[prefix:][::-1]]))
        quantized_prefix = PREFIX_LENGTHS[PREFIX_LENGTHS <= prefix].max(initial=0)
        assert (row.v.common_prefix, row.v.common_suffix) == (prefix, suffix)
        signatures = row.fingerprint, row.v.fingerprint
        assert row.v.likeness == expected_similarity((left, right), signatures)
        assert quantized_prefix >= 0.8 * prefix


def test_sample_contains_min_span_hash_per_bin(monkeypatch):
    monkeypatch.setattr(fingerprints, "_SPANS_AT_ONCE", 37)
    texts = [
        "",
        random_text(1, 90),
        "x" * (SPAN - 1),
        "🙂" * SPAN,
        "",
        random_text(2, 7),
    ]
    for text, signature in zip(
        texts, PrefixHashes(pa.array(texts), Powers()).fingerprints()
    ):
        starts = np.arange(len(text) - SPAN + 1)
        span_hashes = (
            PrefixHashes(pa.array([text]), Powers()).spans(starts, SPAN).tolist()
        )
        min_hashes = {
            h % BINS: f"{h // BINS % 65536:04x}"
            for h in sorted(span_hashes, reverse=True)
        }
        assert extract_sample_hashes(signature.as_py()) == [
            min_hashes.get(n, "ffff") for n in range(BINS) if span_hashes
        ]


def test_similarity_detects_shared_content_at_any_position(spark):
    first, second, third = (random_text(seed, 500) for seed in range(3))
    text = f"{first} {second}"
    variants = [
        f"?{text}",
        f"{first}?{second}",
        f"Menu {text} Share",
        f"{second} {first}",
    ]
    variants += [f"{second} {third}", random_text("unrelated", 1000)]
    *near_duplicates, half_overlap, unrelated = compute_similarities(
        spark, [(text, variant) for variant in variants]
    )
    assert all(0.9 < similarity < 1 for similarity in near_duplicates)
    assert half_overlap == pytest.approx(0.5, abs=0.2) and unrelated < 0.01


def test_longest_common_extension_at_arbitrary_offsets(spark):
    cases = [
        ("banana", 1, "banana", 3, 3),
        ("x🙂yz", 1, "🙂y", 0, 2),
        ("abc", 3, "abc", 0, 0),
        ("abc", -1, "abc", -1, 0),
        ("abc", 7, "abcabcabc", 1, 0),
        (None, 0, "abc", 0, 0),
        ("abc", None, "abc", 0, 0),
    ]
    df = spark.createDataFrame(cases, "a string, i int, b string, j int, expected int")
    result = df.select(
        longest_common_extension(*map(F.col, "aibj")), "expected"
    ).collect()
    assert all(length == expected for length, expected in result)


def test_empty_input_returns_no_rows(spark):
    assert fingerprint(table(spark, [])).collect() == []
    assert compare_versions(table(spark, []), ["row"]).collect() == []
