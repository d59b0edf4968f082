"""Test the Jaccard similarity join against brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from platemap.llm import jaccard
from platemap.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tests.llm.documents import (
    CLASHING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    replace_random_words,
    random_text,
    table,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    count = max(len(words) - width + 1, min(len(words), 1))
    return frozenset(tuple(words[pos : pos + width]) for pos in range(count))


def find_similar_pairs(sets, threshold):
    for a, b in combinations(range(len(sets)), 2):
        overlap = len(sets[a] & sets[b])
        union = len(sets[a]) + len(sets[b]) - overlap
        if overlap and overlap >= Fraction(str(threshold)) * union:
            yield a, b, overlap, overlap / union


def brute_force_components(rows, width=5, threshold=0.8):
    """Return each row's (id, shingle count, component id) and one representative per component."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    sets, roots = [shingles(text, width) for _, text in rows], list(range(len(rows)))
    for a, b, *_ in find_similar_pairs(sets, threshold):
        low, high = sorted((roots[a], roots[b]))
        roots = [low if root == high else root for root in roots]
    groups = [
        (row[0], len(shingle_set), rows[root][0])
        for row, shingle_set, root in zip(rows, sets, roots)
    ]
    return groups, [rows[root] for root in set(roots)]


def make_near_duplicate_rows():
    """Build chains, clusters and pairs above and below the threshold, with randomized ids."""
    chain_words = random_text("chain", 400).split()
    cluster_text = random_text("crowd", 120)
    boundary_text = random_text("exact", 104)
    texts = [
        *(" ".join(chain_words[pos : pos + 104]) for pos in (0, 11, 22, 33, 45, 56)),
        *(replace_random_words(cluster_text, seed, 1 + seed % 4) for seed in range(40)),
        *(f"{cluster_text} {random_text(seed, 20 + seed)}" for seed in range(15)),
        *(" ".join(boundary_text.split()[:size]) for size in (104, 84, 67)),
        *[
            boundary_text.upper(),
            boundary_text.replace(" ", "\n"),
            "a b",
            "a b",
            "a b c",
        ],
    ]
    return list(zip(random.Random(0).sample(range(900), len(texts)), texts))


def test_groups_match_brute_force(spark, small_blocks, as_if_huge):
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    assert to_multiset(near_duplicate_groups(table(spark, rows))) == to_multiset(
        brute_force_components(rows)[0]
    )


@pytest.mark.parametrize(("width", "threshold"), [(1, 0.6), (2, 0.25)])
def test_resolves_dense_posting_lists_over_multiple_rounds(
    spark, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard, "PIVOT_GROWTH", 4)
    rows = [(n, random_text(n, 4 + n % 9, vocabulary=20 // width)) for n in range(150)]
    result = near_duplicate_groups(table(spark, rows), width, threshold)
    assert to_multiset(result) == to_multiset(
        brute_force_components(rows, width, threshold)[0]
    )


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    rows = make_near_duplicate_rows()
    representatives = {
        shingles(text, 5): doc_id for doc_id, text in sorted(rows, reverse=True)
    }
    sets = list(representatives)
    ids = list(representatives.values())
    expected = [
        (*sorted((ids[a], ids[b])), *rest)
        for a, b, *rest in find_similar_pairs(sets, 0.8)
    ]
    assert 0.8 in (pair[-1] for pair in expected)
    assert to_multiset(similar_pairs(table(spark, rows))) == to_multiset(expected)


def test_large_cluster_avoids_quadratic_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verify = jaccard._verified

    def spy_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", spy_verify)
    rows = [
        (n, replace_random_words(random_text("crowd", 150), n, 1)) for n in range(600)
    ]
    assert {
        row.component_id for row in near_duplicate_groups(table(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 10 * len(rows)


def test_keeps_one_row_per_group_with_all_columns(spark, small_blocks):
    rows = make_near_duplicate_rows() + EDGE_CASE_ROWS
    deduplicated = drop_near_duplicates(table(spark, rows))
    assert deduplicated.columns == ["doc_id", "text", *CLASHING_COLUMN_NAMES]
    assert to_multiset(deduplicated) == to_multiset(
        (*row, *CLASHING_COLUMN_NAMES) for row in brute_force_components(rows)[1]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(table(spark, [])).collect() == []
