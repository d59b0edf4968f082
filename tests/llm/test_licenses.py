"""Test the template automaton against regular expressions, and license scans on known examples."""

import re

import numpy as np
import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from platemap.llm import queries
from platemap.llm.inputs import read_table
from platemap.llm.license_templates import PHRASES
from platemap.llm.licenses import scan_licenses
from platemap.llm.token_automaton import TokenAutomaton
from tests.llm.documents import EDGE_CASE_ROWS, to_multiset, table

# Generates (template, equivalent regex) pairs over single-letter words.
TEMPLATES = st.recursive(
    st.sampled_from([("a", "a"), ("b", "b"), ("c", "c"), ("<any:2>", ".{1,2}")]),
    lambda children: st.one_of(
        st.builds(lambda x: (f"[{x[0]}]", f"(?:{x[1]})?"), children),
        st.builds(lambda x, y: (f"{x[0]} {y[0]}", x[1] + y[1]), children, children),
        st.builds(
            lambda x, y: (f"({x[0]}|{y[0]})", f"(?:{x[1]}|{y[1]})"), children, children
        ),
    ),
    max_leaves=8,
)

ISC = """/* Permission to use, copy, modify, and/or distribute this software for any
 * purpose WITH OR WITHOUT fee is hereby granted, provided that the above
 * copyright notice and this permission notice appear in all copies. */"""


def words_and_mentions(text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    return len(words), [
        (label, pos, pos + len(phrase.split()))
        for pos in range(len(words))
        for phrase, label in PHRASES.items()
        if words[pos : pos + len(phrase.split())] == phrase.split()
    ]


@settings(deadline=None, max_examples=400)
@given(TEMPLATES, st.text("abcx", max_size=10))
def test_automaton_matches_equivalent_regex(template, text):
    markup, pattern = template
    assume(not re.fullmatch(pattern, ""))
    automaton = TokenAutomaton([markup])
    word_ids = np.array(
        [automaton.words.get(w.encode(), len(automaton.words)) for w in text], int
    )
    candidates = automaton.possible_starts(word_ids).tolist()
    for start in range(len(text)):
        ends = [
            end
            for end in range(len(text) + 1)
            if re.fullmatch(pattern, text[start:end])
        ]
        assert list(automaton.matches(word_ids, [start])) == [
            (0, start, end) for end in ends[-1:]
        ]
        assert start in candidates or not ends
    assert bool(list(automaton.matches(word_ids, candidates))) == bool(
        re.search(pattern, text)
    )


@pytest.mark.parametrize("markup", ["a [b", "a (b]", "a b)", "[a]", ""])
def test_rejects_invalid_templates(markup):
    with pytest.raises(ValueError):
        TokenAutomaton([markup])


def test_requires_mandatory_wording_and_allows_variants(spark):
    cases = {
        "Released under the MIT License.": (["mit"], 1),
        "distributed under the terms of the mit-licence": (["mit"], 1),
        "Nobody reads the MIT license.": ([], 0.5),
        "Licensed under the Apache License, Version 2.0.": (["apache-2.0"], 1),
        "Licensed under the Apache License, Version 1.1.": ([], 0.5),
        "licensed under the GNU Lesser General Public License version 3": (
            ["lgpl-3.0"],
            1,
        ),
        "Licensed under CC BY-NC 4.0. All rights reserved": (
            ["cc-by-nc", "all-rights-reserved"],
            1,
        ),
        ISC: (["isc"], 1),
        ISC.replace("and/or", "and"): (["isc"], 1),
        ISC.replace("modify, ", ""): ([], 0),
        ISC.replace("is hereby", "is not hereby"): ([], 0),
        "this text ends in all rights": ([], 0),
        "reserved is how this one begins": ([], 0),
    }
    scans = scan_licenses(table(spark, enumerate(cases)).coalesce(1))
    expected = [(doc_id, *outcome) for doc_id, outcome in enumerate(cases.values())]
    assert to_multiset(scans.select("doc_id", "notices.label", "score")) == to_multiset(
        expected
    )


def test_placeholder_matches_bounded_number_of_words(spark):
    texts = ["by only", "by Ann only", "x by Ann B. Smith only", "by a b c d only"]
    scans = scan_licenses(table(spark, enumerate(texts)), {"own": "by <holder:3> only"})
    expected = {0: [], 1: [("own", 0, 3)], 2: [("own", 1, 6)], 3: []}
    assert dict(scans.select("doc_id", "notices").collect()) == expected


def test_mentions_in_edge_case_rows_match_brute_force(spark):
    near_misses = "general general public license mit licenses émit license"
    rows = [
        (1, f"MIT mit\nLICENSE;apache_license {near_misses}"),
        (2, "mit license " * 5000),
    ]
    rows += EDGE_CASE_ROWS
    scans = scan_licenses(table(spark, rows)).select("doc_id", "n_words", "mentions")
    assert to_multiset(scans) == to_multiset(
        (doc_id, *words_and_mentions(text)) for doc_id, text in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(table(spark, [])).collect() == []


def test_license_scan_job_matches_brute_force(spark, medium_dir):
    texts = dict(
        read_table(spark, medium_dir, "documents").select("doc_id", "text").collect()
    )
    scans = queries.license_scan(spark, medium_dir).collect()
    assert len(scans) == len(texts) and any(
        row.labels != row.base_labels for row in scans
    )
    for row in scans:
        n_words, mentions = words_and_mentions(texts[row.doc_id])
        starts = [pos for _, pos, _ in mentions]
        labels = sorted({label for label, *_ in mentions})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:5] == (n_words, len(starts), *start_bounds)
        assert row.base_labels == ",".join(labels) and set(labels) <= set(
            row.labels.split(",")
        )
