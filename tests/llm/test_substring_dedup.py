"""Test recompression consistency and compare substring deduplication with brute force."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platemap.llm.arrays import mix64
from platemap.llm.recompression import window_symbols
from platemap.llm.substring_dedup import remove_repeated_passages
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    random_text,
    positions_to_spans,
    table,
)

RUNS = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=4), st.integers(1, 5)), max_size=12
)
TOKENS = RUNS.map(
    lambda runs: [token for pattern, repeats in runs for token in pattern * repeats]
)


def deduplicate_brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = (text or "").encode().split(), set()
        for pos in range(len(words) - window + 1):
            ngram = tuple(words[pos : pos + window])
            removed.update(range(pos, pos + window) if ngram in seen else ())
            seen.add(ngram)
        deduplicated = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), positions_to_spans(
            removed
        ), deduplicated.decode()


@settings(deadline=None, max_examples=400)
@given(TOKENS, TOKENS, TOKENS, TOKENS, st.sampled_from([1, 4, 9, 20, 33]))
def test_identical_windows_map_to_same_symbol(
    prefix, passage, separator, suffix, width
):
    tokens = [*prefix, *passage, *separator, *passage, *suffix]
    occurrences, symbols = window_symbols(mix64(np.array(tokens, np.uint64)), width)
    last_occurrence = {}
    for pos in range(len(tokens) - width + 1):
        ngram = tuple(tokens[pos : pos + width])
        if ngram in last_occurrence:
            assert symbols[occurrences[pos]] == symbols[last_occurrence[ngram]]
            assert occurrences[pos] != last_occurrence[ngram]
        last_occurrence[ngram] = occurrences[pos]


def test_selected_symbols_are_sparse_and_mostly_unique():
    tokens = mix64(np.random.default_rng(0).integers(0, 300, 20_000, np.uint64))
    occurrences, symbols = window_symbols(tokens, 20)
    selected = np.unique(occurrences)
    assert len(selected) < len(tokens) / 4
    assert len(np.unique(symbols[selected])) > 0.99 * len(selected)


def test_removes_20_word_duplicates_and_keeps_first_occurrence(spark, small_blocks):
    base = random_text("base", 400)
    passage = random_text("passage", 100).split()
    rows = [
        (2, " ".join(["a", *passage[:20], "b"])),
        (1, "\n\t".join(["c", *passage[:20], "d"])),
        (3, " ".join([*passage[30:49], "e", *passage[30:49]])),
        (4, " ".join(passage[50:60])),
        (5, " ".join(passage[60:70])),
        (6, " ".join(passage[50:70])),
        (7, " ".join(passage[:20]).upper()),
        *((40 - seed, replace_random_words(base, seed, 9)) for seed in range(20)),
        *EDGE_CASE_ROWS,
    ]
    result = remove_repeated_passages(table(spark, rows), keep_layout=False).collect()
    assert to_multiset(result) == to_multiset(deduplicate_brute_force(rows, 20))
    removed = {row.doc_id: row.removed for row in result}
    assert (removed[2], removed[911]) == ([(1, 21)], [(1, 700)])
    assert removed[1] == removed[3] == removed[6] == removed[7] == []


@pytest.mark.parametrize("window", [1, 8, 20])
def test_small_vocabulary_texts_match_brute_force(spark, small_blocks, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("abc", [12, 3, 1], k=rng.randrange(200))))
        for doc_id in rng.sample(range(1000), 80)
    ]
    result = remove_repeated_passages(table(spark, rows), window, keep_layout=False)
    assert to_multiset(result) == to_multiset(deduplicate_brute_force(rows, window))


def test_preserves_whitespace_around_removed_passage(spark):
    rows = [(1, "to be or not"), (2, "Títle\n\nto  be\tor\n  the end\n"), (3, None)]
    result = remove_repeated_passages(table(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert dict(result.collect()) == {
        1: "to be or not",
        2: "Títle\n\n\n  the end\n",
        3: "",
    }


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []
