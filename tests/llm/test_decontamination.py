"""Test spaced-seed decontamination against a brute-force sliding-window search."""

import random
import re
from itertools import combinations

import pytest

from platemap.llm import decontamination, queries
from platemap.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_contamination,
)
from platemap.llm.inputs import read_table
from tests.llm.documents import (
    CLASHING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    to_multiset,
    random_text,
    positions_to_spans,
    table,
)

BENCHMARK_ITEMS = [
    (1, random_text("first", 40)),
    (1, random_text("first", 40)),
    (2, random_text("second", 13)),
    (3, random_text("short", 9)),
    (4, random_text("too short", 7)),
    (5, None),
    (6, ""),
    (None, random_text("nameless item", 20)),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return table(spark, items).withColumnRenamed("doc_id", "item_id")


def split_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(rows, items):
    items = {item_id: split_words(text) for item_id, text in items}
    for doc_id, text in rows:
        words, overlaps = split_words(text), []
        for item_id, item in items.items():
            width, max_mismatches, positions = (
                min(len(item), 13),
                2 * (len(item) >= 13),
                set(),
            )
            in_item = [word in item for word in words] if width >= 8 else []
            for pos in range(len(in_item) - width + 1):
                if sum(
                    in_item[pos : pos + width]
                ) >= width - max_mismatches > 0 and any(
                    sum(map(str.__ne__, words[pos : pos + width], item[start:]))
                    <= max_mismatches
                    for start in range(len(item) - width + 1)
                ):
                    positions.update(range(pos, pos + width))
            overlaps += [(item_id, *span) for span in positions_to_spans(positions)]
        yield doc_id, bool(overlaps), sorted(
            overlaps, key=lambda x: (x[0] is not None, x)
        )


def make_contaminated_rows():
    item_words = BENCHMARK_ITEMS[0][1].split()
    return [
        (1, f"{random_text(1, 30)} {BENCHMARK_ITEMS[0][1]} {random_text(2, 30)}"),
        (2, "“" + "!!\n".join(item_words[5:18]).upper() + "”"),
        (3, " ".join(item_words[5:17])),
        (
            4,
            f"{BENCHMARK_ITEMS[3][1]} and {BENCHMARK_ITEMS[4][1]} and {BENCHMARK_ITEMS[7][1]} and {BENCHMARK_ITEMS[3][1]}",
        ),
        (5, BENCHMARK_ITEMS[3][1].replace(BENCHMARK_ITEMS[3][1].split()[8], "other")),
        (6, " ".join(item_words[:7])),
        (7, " ".join(item_words[7:14])),
    ]


def test_overlaps_match_brute_force(spark, small_blocks, as_if_huge):
    rows = make_contaminated_rows() + EDGE_CASE_ROWS
    result = find_contamination(table(spark, rows), make_benchmark_df(spark)).collect()
    assert to_multiset(result) == to_multiset(
        brute_force_overlaps(rows, BENCHMARK_ITEMS)
    )
    assert {row.doc_id for row in result if row.contaminated} == {1, 2, 4}


def test_tolerates_two_substitutions_but_not_three(spark):
    cases = [*combinations(range(13), 2), *combinations(range(13), 3)]
    words = BENCHMARK_ITEMS[2][1].split()
    rows = enumerate(
        " ".join(words[i] + "z" * (i in case) for i in range(13)) for case in cases
    )
    result = find_contamination(table(spark, rows), make_benchmark_df(spark)).collect()
    assert all(row.contaminated == (len(cases[row.doc_id]) == 2) for row in result)


@pytest.mark.parametrize("crowded_from", [0, 2, 1000])
def test_small_vocabulary_overlaps_match_brute_force(spark, monkeypatch, crowded_from):
    monkeypatch.setattr(decontamination, "CROWDED_SEED", crowded_from)
    rng = random.Random(0)
    items = [
        (n, random_text(f"item {n}", rng.randrange(6, 25), vocabulary=2))
        for n in range(8)
    ]
    rows = [(n, random_text(n, rng.randrange(60), vocabulary=2)) for n in range(40)]
    result = find_contamination(table(spark, rows), make_benchmark_df(spark, items))
    assert to_multiset(result) == to_multiset(brute_force_overlaps(rows, items))


def test_shared_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = random_text("instruction", 9)
    join_results = []
    original_join = decontamination.balanced_join

    def spy_join(*args):
        join_results.append(original_join(*args))
        return join_results[-1]

    monkeypatch.setattr(decontamination, "balanced_join", spy_join)
    items = [(n, f"{phrase} {random_text(f'item {n}', 10)}") for n in range(300)]
    rows = [
        (n, f"{random_text(n, 10)} {phrase} {random_text(1000 + n, 10)}")
        for n in range(300)
    ]
    clean_docs = drop_contaminated(
        table(spark, [*rows, (300, items[7][1])]), make_benchmark_df(spark, items)
    )
    assert to_multiset(clean_docs.select("doc_id", "text")) == to_multiset(rows)
    assert sum(pairs.count() for pairs in join_results) < len(items) * len(rows) / 50


def test_clean_rows_keep_all_columns(spark):
    rows = make_contaminated_rows() + EDGE_CASE_ROWS
    clean_docs = drop_contaminated(table(spark, rows), make_benchmark_df(spark))
    assert to_multiset(clean_docs) == to_multiset(
        (*row, *CLASHING_COLUMN_NAMES) for row in rows if row[0] not in (1, 2, 4)
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="would miss"):
        OverlapRule(masks=("111111",))


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        find_contamination(table(spark, []), make_benchmark_df(spark)).collect() == []
    )
    result = find_contamination(
        table(spark, make_contaminated_rows()), make_benchmark_df(spark, [])
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, False, []) for doc_id, _ in make_contaminated_rows()
    )


def test_benchmark_overlaps_job_matches_brute_force(spark, small_dir):
    rows = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    expected = list(
        brute_force_overlaps(rows, read_table(spark, small_dir, "benchmark").collect())
    )
    result = queries.benchmark_overlaps(spark, small_dir)
    assert any(contaminated for _, contaminated, _ in expected)
    assert to_multiset(
        result.select("doc_id", "contaminated", "longest_overlap")
    ) == to_multiset(
        (
            doc_id,
            contaminated,
            max((end - start for _, start, end in overlaps), default=0),
        )
        for doc_id, contaminated, overlaps in expected
    )
