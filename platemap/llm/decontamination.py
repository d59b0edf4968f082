"""Benchmark decontamination with spaced seeds (Burkhardt and Kärkkäinen, 2003).

A document overlaps a benchmark item when a window of words matches with at most a few
substitutions. A *seed* hashes the words at the 1 positions of a fixed mask and ignores the rest.
The masks guarantee that at least one seed in the window avoids every substitution.

Document seeds are joined to item seeds, and the windows around each hit are verified word by word.
A size-capped Bloom filter prunes nearly all document seeds before that join.

Many items may share a phrase, such as an instruction, whose seeds would join all of those items to
every document containing it. Around such *hot* seeds, whole windows are rehashed under every mask
that ignores exactly the allowed number of substitutions, so only true overlaps share a join key.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platemap.checkpoints import materialize_with_size
from platemap.functions.sql import array, exprs
from platemap.llm.arrays import ngram_hashes, to_list_array, concat_ranges
from platemap.llm.corpus import Corpus, stored
from platemap.llm.texts import (
    arrow_schema,
    normalized_words,
    slice_batch,
    sanitize_text,
)
from platemap.operators.skew import balanced_join

# Approximate Bloom filter bits per seed, and the maximum filter size (32 MiB).
_BITS_PER_SEED, _MAX_FILTER_BITS = 128, 1 << 28
_PROBE_SHIFTS = (0, 18, 36)

# A seed is hot if it occurs more than this many times in the benchmark.
CROWDED_SEED = 128

_SEED_SCHEMA = (
    "owner bigint, n_words int, place int, seed bigint, context array<bigint>"
)


def _set_bit_positions(mask: str) -> list[int]:
    return [pos for pos, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` words with at most ``substitutions`` mismatches.

    Items shorter than the window must match exactly and in full. Items with fewer than
    ``min_words`` words are ignored as too common. Masks that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    min_words: int = 8
    masks: tuple[str, ...] = ("1011111", "1110001101")

    def __post_init__(self) -> None:
        def detects(length: int, mismatches: tuple[int, ...]) -> bool:
            return any(
                all(start + pos not in mismatches for pos in _set_bit_positions(mask))
                for mask in self.masks
                for start in range(length - len(mask) + 1)
            )

        cases = combinations(range(self.window), self.substitutions)
        if not (
            detects(self.min_words, ())
            and all(detects(self.window, case) for case in cases)
        ):
            raise ValueError(f"the masks {self.masks} would miss some overlaps")

    @property
    def lead(self) -> int:
        """The maximum offset of a seed from the start of its window, in words."""
        return self.window - min(map(len, self.masks))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return each document's ``doc_id``, ``contaminated`` flag and benchmark ``overlaps``.

    ``benchmark`` must have an integer ``item_id`` and a ``text`` column. Words are compared by
    64-bit hash, ignoring case and punctuation. Each overlap has an ``item_id`` and the ``start``
    and ``end`` word offsets of a maximal span of matching windows; the list is sorted by these.

    Null and empty texts on either side never match. Duplicate documents each produce a row,
    duplicate items count once, and null ids are passed through. Extra columns are ignored. Empty
    ``docs`` produce empty output, and an empty benchmark marks every document as clean.
    """
    corpus = Corpus.of(docs)
    agg_expr = "sort_array(collect_list(struct(item_id, start, end))) AS overlaps"
    overlaps = (
        _merge_windows(_find_matching_windows(corpus, benchmark, rule))
        .groupBy("row")
        .agg(*exprs(agg_expr))
    )
    return corpus.rows.join(overlaps, "row", "left").selectExpr(
        "doc_id",
        "overlaps IS NOT NULL AS contaminated",
        "coalesce(overlaps, array()) AS overlaps",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_contamination`` would flag, keeping all columns."""
    corpus = Corpus.of(docs, keep_columns=True)
    # Which item matches is irrelevant; with a constant id, shared text is matched only once.
    items = benchmark.select(F.lit(0).alias("item_id"), "text")
    return corpus.without(_find_matching_windows(corpus, items, rule)).documents()


def _find_matching_windows(
    corpus: Corpus, benchmark: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the ``row``, ``item_id``, ``start`` and ``end`` of every matching window."""
    items = benchmark.select(
        F.col("item_id").cast("bigint").alias("owner"), sanitize_text()
    )
    item_seeds = _seeds(items.distinct(), rule, lambda seeds: np.arange(len(seeds)))
    item_seeds = stored(
        item_seeds.filter(f"n_words >= {min(rule.min_words, rule.window)}")
    )
    bloom = benchmark.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    texts = corpus.rows.selectExpr("row AS owner", "text")
    doc_seeds = stored(
        _seeds(texts, rule, lambda seeds: _probe_bloom_filter(bloom.value, seeds))
    )

    hot_seed_counts = (
        item_seeds.groupBy("seed").count().filter(f"count > {CROWDED_SEED}")
    )
    hot_seeds, size = materialize_with_size(hot_seed_counts.select("seed"))
    if not size:
        return _verified(doc_seeds, item_seeds, rule).distinct()
    cold_sides = (
        side.join(hot_seeds, "seed", "anti") for side in (doc_seeds, item_seeds)
    )
    hot_sides = (
        side.join(hot_seeds, "seed", "semi") for side in (doc_seeds, item_seeds)
    )
    return (
        _verified(*cold_sides, rule)
        .union(_match_hot_seeds(*hot_sides, rule))
        .distinct()
    )


def _verified(
    doc_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Join document and item seeds and return the windows around each hit that satisfy ``rule``."""
    hits = balanced_join(
        doc_seeds.selectExpr("owner AS row", "place", "seed", "context"),
        item_seeds.selectExpr(
            "owner AS item_id",
            "seed",
            "context AS item_context",
            f"least(n_words, {rule.window}) AS width",
            f"if(n_words < {rule.window}, 0, {rule.substitutions}) AS allowed",
        ),
        ["seed"],
    )
    # A position outside either text costs enough to disqualify the window.
    cost = f"if(a = 0 OR b = 0, {rule.window}, int(a != b))"
    window_cost = (
        "aggregate(slice(costs, at + 1, width), 0, (total, cost) -> total + cost)"
    )
    matching_shifts = (
        f"filter(sequence(0, {rule.lead}), at -> {window_cost} <= allowed)"
    )
    return (
        hits.selectExpr(
            "*", f"zip_with(context, item_context, (a, b) -> {cost}) AS costs"
        )
        .selectExpr("*", f"explode({matching_shifts}) AS shift")
        .selectExpr(
            "row", "item_id", f"bigint(place - {rule.lead} + shift) AS start", "width"
        )
        .selectExpr("row", "item_id", "start", "start + width AS end")
    )


def _match_hot_seeds(
    doc_seeds: DataFrame, item_seeds: DataFrame, rule: OverlapRule
) -> DataFrame:
    """Return the matching windows around hot seeds, looking up each distinct n-gram once."""

    def explode_windows(seeds: DataFrame, widths: str) -> DataFrame:
        return (
            seeds.selectExpr("*", f"explode(sequence(0, {rule.lead})) AS shift")
            .selectExpr("*", f"explode({widths}) AS width")
            .selectExpr("*", "slice(context, shift + 1, width) AS words")
            .filter("NOT array_contains(words, 0L)")
            .selectExpr(
                "owner", f"bigint(place - {rule.lead} + shift) AS start", "words"
            )
        )

    cases = combinations(range(rule.window), rule.substitutions)
    masks = f"CAST({array(map(array, cases))} AS array<array<int>>)"
    masked = "xxhash64(transform(words, (word, at) -> if(array_contains(ignored, at), 0L, word)))"
    hashes = f"transform({masks}, ignored -> {masked})"
    seed_expr = f"explode(if(size(words) < {rule.window}, array(xxhash64(words)), {hashes})) seed"

    all_widths = f"sequence({min(rule.min_words, rule.window)}, {rule.window})"
    doc_windows = stored(explode_windows(doc_seeds, all_widths).distinct())
    item_windows = (
        explode_windows(item_seeds, f"array(least(n_words, {rule.window}))")
        .drop("start")
        .distinct()
    )
    ngram_matches = balanced_join(
        stored(
            doc_windows.select("words")
            .distinct()
            .selectExpr("xxhash64(words) AS wording", seed_expr)
        ),
        stored(item_windows.selectExpr("owner AS item_id", seed_expr).distinct()),
        ["seed"],
    )
    window_matches = balanced_join(
        doc_windows.selectExpr(
            "owner", "start", "size(words) AS width", "xxhash64(words) AS wording"
        ),
        stored(ngram_matches.select("wording", "item_id").distinct()),
        ["wording"],
    )
    return window_matches.selectExpr(
        "owner AS row", "item_id", "start", "start + width AS end"
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows for each document and item."""
    window_spec = Window.partitionBy("row", "item_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("gap", F.col("start") > prev_max_end)
        .withColumn("stretch", F.count_if("gap").over(window_spec))
        .groupBy("row", "item_id", "stretch")
        .agg(*exprs("min(start) AS start", "max(end) AS end"))
    )


def _seeds(
    texts: DataFrame,
    rule: OverlapRule,
    select_indices: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the selected seeds and their context word hashes, zero-padded outside the text."""
    schema = arrow_schema(_SEED_SCHEMA)
    context_offsets = np.arange(-rule.lead, rule.window)

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (chunk for batch in batches for chunk in slice_batch(batch)):
            words = normalized_words(chunk["text"])
            tokens, text_starts = words.hashes_apart(rule.window)
            for mask_index, mask in enumerate(rule.masks):
                starts = concat_ranges(
                    text_starts, np.maximum(words.counts - len(mask) + 1, 0)
                )
                seeds = ngram_hashes(
                    tokens, starts, _set_bit_positions(mask), mask_index
                )
                selected = select_indices(seeds)
                starts = starts[selected]
                seeds = seeds[selected].view(np.int64)
                rows = np.searchsorted(text_starts, starts, side="right") - 1
                context = tokens[(starts[:, None] + context_offsets).ravel()].view(
                    np.int64
                )
                contexts = to_list_array(
                    np.arange(len(starts) + 1) * len(context_offsets), context
                )
                metadata = (
                    chunk["owner"].take(rows),
                    words.counts[rows],
                    starts - text_starts[rows],
                )
                yield pa.record_batch([*metadata, seeds, contexts], schema)

    return texts.mapInArrow(extract_seeds, _SEED_SCHEMA)


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    n_bits = min(
        1 << (_BITS_PER_SEED * max(seeds.count(), 1)).bit_length(), _MAX_FILTER_BITS
    )
    probes = ", ".join(
        f"shiftright(seed, {shift}) & {n_bits - 1}" for shift in _PROBE_SHIFTS
    )
    nonzero_words = (
        seeds.selectExpr(f"explode(array({probes})) AS probe")
        .groupBy(F.expr("int(shiftright(probe, 6)) AS word"))
        .agg(*exprs("bit_or(shiftleft(1L, int(probe & 63))) AS bits"))
        .toArrow()
    )
    bitset = np.zeros(n_bits // 64, "<i8")
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bitset.view(np.uint8)


def _probe_bloom_filter(bloom: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the indices of the ``seeds`` that may be in the Bloom filter."""
    candidates = np.arange(len(seeds))
    for shift in _PROBE_SHIFTS:
        probes = (seeds[candidates] >> shift & 8 * len(bloom) - 1).view(np.int64)
        candidates = candidates[bloom[probes >> 3] >> (probes & 7) & 1 == 1]
    return candidates
