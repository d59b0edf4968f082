"""Exact Jaccard self-join on word n-grams using vertical partitioning (Rong et al., 2017).

1. Deduplicate documents with identical n-gram sets, keeping one representative of each.
2. Count n-grams across the corpus and order them globally, rarest first. Partition that order into
   fragments, which splits every set into *segments*. N-grams that occur once cannot match and only
   count toward the set size; sets with too many of them are pruned.
3. Apply prefix filtering: similar sets must share an n-gram in their prefixes, so each prefix
   n-gram gets a posting list of candidates.
4. Compute each candidate pair's overlap per fragment and sum the results.

A posting list may hold a third of the corpus, so its pairs are never generated all at once. Each
iteration compares a few *pivots* with the other members and removes them from the list, skipping
pairs that earlier edges already connect. A cluster of near duplicates therefore costs about one
comparison per member. Posting lists are only aggregated or joined, so partial aggregation and
Spark's skew joins split the long ones.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemap.checkpoints import materialize_with_count, materialize_for_join
from platemap.functions.sql import exprs
from platemap.llm.arrays import (
    ngram_hashes,
    to_list_array,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from platemap.llm.corpus import Corpus, LogFrequencyLookup, stored
from platemap.llm.texts import Words, slice_batch
from platemap.operators.graphs import connected_components

# An n-gram's global sort key is its log2 frequency bucket followed by 56 bits of its hash.
# Each frequency bucket is split into two fragments.
_HASH_BITS = 56
_FRAGMENT_SHIFT = _HASH_BITS - 1

# Growth factor for the number of pivots per iteration. The first iteration uses a single pivot.
PIVOT_GROWTH = 16
_SAMPLING_BUCKETS = 1 << 40


@dataclass(frozen=True)
class _Measure:
    """Similarity criteria: n-gram size (``words``) and minimum Jaccard index (``threshold``)."""

    words: int
    threshold: Fraction

    @classmethod
    def of(cls, ngram_size: int, threshold: float) -> "_Measure":
        if ngram_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "n-grams need a word, and the threshold must be above 0 and at most 1"
            )
        return cls(ngram_size, Fraction(threshold).limit_denominator())

    def enough(self, overlap: str, total_size: str) -> str:
        """Build a SQL predicate testing an overlap and combined set size against the threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            f"({overlap}) * {numerator + denominator} >= ({total_size}) * {numerator}"
        )


def near_duplicate_groups(
    docs: DataFrame, ngram_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Each text becomes a set of n-grams of ``ngram_size`` words, split on ASCII whitespace with A-Z
    lowercased. A shorter text is a single n-gram. Two documents are connected if their Jaccard
    index is at least ``threshold``; n-grams are compared by 56-bit hashes. ``component_id`` is the
    smallest id in the connected component.

    A null or empty text has an empty set, matches nothing and forms its own component. Duplicate
    rows match like any other copies. A component's id is null only if it has no non-null id. Extra
    columns are ignored, and empty input produces empty output.
    """
    groups = _assign_components(Corpus.of(docs), _Measure.of(ngram_size, threshold))
    return groups.selectExpr(
        "doc_id", "size AS n_shingles", "head.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, ngram_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one row from each of the ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept (nulls last), with ties broken by read order. Rows without
    words belong to no group and are always kept.
    """
    corpus = Corpus.of(docs, keep_columns=True)
    groups = _assign_components(corpus, _Measure.of(ngram_size, threshold))
    return corpus.without(groups.filter("row != head.row")).documents()


def similar_pairs(
    docs: DataFrame, ngram_size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return all similar pairs of distinct sets: ``doc_id``, ``other_id``, ``overlap``, ``jaccard``.

    Sets are built as in ``near_duplicate_groups``, and each is represented by its smallest id.
    Unlike the groups, this output grows quadratically with the size of a near-duplicate cluster.
    """
    corpus = Corpus.of(docs)
    measure = _Measure.of(ngram_size, threshold)
    sets = _group_identical_sets(corpus, measure)
    edges, _ = _find_similarity_edges(
        _build_segments(corpus, sets, measure), measure, skip_connected=False
    )
    for side in "ab":
        edges = edges.join(
            sets.selectExpr(f"row AS {side}", f"doc_id AS id_{side}"), side
        )
    ordered = edges.withColumn("ids", F.array_sort(F.array("id_a", "id_b")))
    return ordered.selectExpr(
        "ids[0] AS doc_id", "ids[1] AS other_id", "overlap", "jaccard"
    )


def _assign_components(corpus: Corpus, measure: _Measure) -> DataFrame:
    """Return each ``row`` with its ``doc_id``, set ``size`` and component representative ``head``."""
    sets = _group_identical_sets(corpus, measure)
    _, components = _find_similarity_edges(
        _build_segments(corpus, sets, measure), measure, skip_connected=True
    )
    connected_sets = sets.join(components.toDF("row", "component"), "row")
    representatives = stored(
        connected_sets.groupBy("component").agg(*exprs("min(first) AS head"))
    )
    representative_by_set = components.join(representatives, "component")
    return sets.join(
        representative_by_set, F.col("first.row") == F.col("node"), "left"
    ).selectExpr("row", "doc_id", "size", "coalesce(head, first) AS head")


def _group_identical_sets(corpus: Corpus, measure: _Measure) -> DataFrame:
    """Return each ``row`` with its ``doc_id``, set ``size`` and the ``first`` row with that set."""

    def compute_digests(batch: pa.RecordBatch) -> list:
        shingles, sizes = _hash_shingles(batch, measure.words)
        prefix_sums = (
            np.pad(np.cumsum(hashes), (1, 0)) for hashes in (shingles, mix64(shingles))
        )
        digests = (
            np.diff(sums[sizes_to_offsets(sizes)]).view(np.int64)
            for sums in prefix_sums
        )
        # Use the row id as the digest of an empty set so that it matches no other set.
        row_ids = batch["row"].to_numpy()
        return [
            row_ids,
            batch["doc_id"],
            sizes,
            *(np.where(sizes, digest, row_ids) for digest in digests),
        ]

    key_columns = ["size", "digest", "digest_rest"]
    schema = "row bigint, doc_id bigint, size bigint, digest bigint, digest_rest bigint"
    sets = stored(corpus.visit(compute_digests, schema))
    first_row_expr = "min(struct(doc_id IS NULL AS nameless, doc_id, row)) AS first"
    representatives = stored(sets.groupBy(*key_columns).agg(*exprs(first_row_expr)))
    return stored(
        sets.join(representatives, key_columns).select("row", "doc_id", "size", "first")
    )


def _build_segments(corpus: Corpus, sets: DataFrame, measure: _Measure) -> DataFrame:
    """Split each distinct set's shared ``shingles`` by ``fragment``, in global order.

    ``remaining`` counts the set's n-grams from the start of the segment onward. The segment's first
    ``listed`` n-grams are in the set's prefix, so each could be its first match with a similar set.
    """
    numerator, denominator = measure.threshold.as_integer_ratio()

    def segment_batch(
        batch: pa.RecordBatch, frequency_lookup: LogFrequencyLookup
    ) -> list:
        shingles, sizes = _hash_shingles(batch, measure.words)
        log_freq = frequency_lookup(shingles)
        doc_indices = np.repeat(np.arange(len(sizes)), sizes)
        n_shared = np.bincount(doc_indices[log_freq > 0], minlength=len(sizes))
        min_overlap = -(-sizes * numerator // denominator)
        keep_mask = (log_freq > 0) & (n_shared >= min_overlap)[doc_indices]
        hashes = (shingles[keep_mask] >> 64 - _HASH_BITS).view(np.int64)
        sort_keys = log_freq[keep_mask].astype(np.int64) << _HASH_BITS | hashes
        doc_indices = doc_indices[keep_mask]
        sort_keys = sort_keys[np.lexsort((sort_keys, doc_indices))]

        starts, lengths = find_runs(doc_indices, sort_keys >> _FRAGMENT_SHIFT)
        segment_docs = doc_indices[starts]
        fragment = sort_keys[starts] >> _FRAGMENT_SHIFT
        remaining = np.searchsorted(doc_indices, segment_docs, side="right") - starts
        prefix_lengths = np.clip(remaining - min_overlap[segment_docs] + 1, 0, lengths)
        shingles = to_list_array(sizes_to_offsets(lengths), sort_keys)
        return [
            batch["row"].take(segment_docs),
            sizes[segment_docs],
            fragment,
            remaining,
            prefix_lengths,
            shingles,
        ]

    deduplicated = corpus.without(sets.filter("row != first.row"))
    return stored(
        deduplicated.visit_counted(
            lambda batch: _hash_shingles(batch, measure.words)[0],
            segment_batch,
            "row bigint, size bigint, fragment int, remaining bigint, listed int, "
            "shingles array<bigint>",
        )
    )


def _hash_shingles(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct n-gram hashes, and the count per text."""
    hashes, sizes = [], []
    for chunk in slice_batch(batch):
        words = Words.of(pc.ascii_lower(chunk["text"]))
        tokens, starts = words.hashes_apart(width - 1)
        counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
        ngrams = ngram_hashes(tokens, concat_ranges(starts, counts), range(width))
        offsets = sizes_to_offsets(counts)
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            ngrams[start:end].sort()
        distinct_indices, _ = find_runs(
            np.repeat(np.arange(len(counts)), counts), ngrams
        )
        hashes.append(ngrams[distinct_indices])
        sizes.append(np.diff(np.searchsorted(distinct_indices, offsets)))
    return np.concatenate(hashes), np.concatenate(sizes)


def _find_similarity_edges(
    segments: DataFrame, measure: _Measure, skip_connected: bool
) -> tuple[DataFrame, DataFrame]:
    """Return verified edges between rows ``a`` and ``b``, plus components if ``skip_connected``."""
    shared_ratios = segments.groupBy("row").agg(
        *exprs("max(remaining / size) AS shared")
    )
    postings = (
        segments.filter("listed > 0")
        .selectExpr(
            "row", "size", "remaining", "slice(shingles, 1, listed) AS shingles"
        )
        .join(shared_ratios, "row")
        .selectExpr("*", "posexplode(shingles) AS (position, shingle)")
        .selectExpr(
            "shingle", "row", "size", "remaining - position AS remaining", "shared"
        )
    )
    edge_dfs = []
    components = segments.selectExpr("row AS node", "row AS component").limit(0)
    for iteration in count():
        pivot_quota = PIVOT_GROWTH**iteration if iteration else 0
        members = _with_pivots(postings, components, pivot_quota, measure)
        new_edges, n_new_edges = materialize_with_count(
            _verified(_generate_candidates(members, measure), segments, measure)
        )
        edge_dfs.append(new_edges)
        edges = reduce(DataFrame.union, edge_dfs)
        if skip_connected and n_new_edges:
            components = connected_components(
                edges.selectExpr("a", "b", "a AS locality")
            )
            components, _ = materialize_for_join(components)
        postings = members.filter("NOT (pivot OR finished)").select(postings.columns)
        if postings.isEmpty():
            return edges.distinct(), components


def _with_pivots(
    postings: DataFrame, components: DataFrame, pivot_quota: int, measure: _Measure
) -> DataFrame:
    """Return members of posting lists that can still add edges, flagging this iteration's pivots.

    Every unresolved pair in a list has a member outside the list's largest component. It also has
    a *leader*: a member with enough remaining n-grams to match a set of its own size. About
    ``pivot_quota`` pivots are sampled from the smaller of these two groups, and a list is
    ``finished`` once that group is exhausted. The leader with the highest ratio of shared n-grams
    is always a pivot. Members with too few remaining n-grams to match even the shortest leader are
    pruned immediately.
    """
    members = postings.join(
        components.toDF("row", "component"), "row", "left"
    ).selectExpr(
        *postings.columns,
        "coalesce(component, row) AS component",
        f"{measure.enough('remaining', '2 * size')} AS leader",
    )
    component_stats = members.groupBy("shingle", "component").agg(
        *exprs("count(*) AS n", "count_if(leader) AS leaders"),
        *exprs("max(if(leader, struct(shared, row), NULL)) AS best"),
        *exprs("min(if(leader, size, NULL)) AS shortest"),
    )
    active_lists = (
        component_stats.groupBy("shingle")
        .agg(
            *exprs(
                "sum(n) AS length",
                "sum(leaders) AS leaders",
                "sum(n) - max(n) AS outsiders",
                "max(struct(n, component)).component AS largest",
                "max(best).row AS best",
                "min(shortest) AS shortest",
            )
        )
        .filter("leaders > 0 AND outsiders > 0")
    )
    is_eligible = "if(leaders <= outsiders, leader, component != largest)"
    is_sampled = f"pmod(xxhash64(row), {_SAMPLING_BUCKETS}) / {_SAMPLING_BUCKETS} * least(leaders, outsiders) < {pivot_quota}"
    active_members = members.join(materialize_for_join(active_lists)[0], "shingle")
    flagged_members = active_members.filter(
        measure.enough("remaining", "size + shortest")
    ).selectExpr(
        *postings.columns,
        "component",
        f"row = best OR {is_eligible} AND {is_sampled} AS pivot",
        f"length = 2 OR least(leaders, outsiders) <= {pivot_quota} AS finished",
    )
    return stored(flagged_members)


def _generate_candidates(members: DataFrame, measure: _Measure) -> DataFrame:
    """Pair each pivot with unconnected members of its posting list that could be similar."""
    pivots = members.filter("pivot").selectExpr(
        "shingle", "struct(row, size, remaining, component) AS other"
    )
    can_match = measure.enough("least(remaining, other.remaining)", "size + other.size")
    pairs = members.join(pivots, "shingle").filter(
        f"component != other.component AND {can_match}"
    )
    ordered = pairs.selectExpr(
        "least(row, other.row) AS a", "greatest(row, other.row) AS b"
    )
    return ordered.distinct()


def _verified(pairs: DataFrame, segments: DataFrame, measure: _Measure) -> DataFrame:
    """Keep the similar ``pairs``, adding ``overlap`` (summed over fragments) and ``jaccard``."""
    pairs, is_small = materialize_for_join(pairs)

    def select_segments(side: str) -> DataFrame:
        side_segments = (
            segments.join(pairs.select(side).toDF("row"), "row", "semi")
            if is_small
            else segments
        )
        return side_segments.selectExpr(
            f"row AS {side}",
            "fragment",
            f"size AS size_{side}",
            f"shingles AS shingles_{side}",
        )

    overlaps = (
        pairs.join(select_segments("a"), "a")
        .join(select_segments("b"), ["b", "fragment"])
        .groupBy("a", "b", F.expr("size_a + size_b AS total"))
        .agg(*exprs("sum(size(array_intersect(shingles_a, shingles_b))) AS overlap"))
    )
    return overlaps.filter(measure.enough("overlap", "total")).selectExpr(
        "a", "b", "overlap", "overlap / (total - overlap) AS jaccard"
    )
