"""Suffix array deduplication: remove all occurrences of every long repeated byte string.

A single suffix array over the whole corpus would have to be built on one machine. Instead, windows
are partitioned into independent collections of short strings, which suit column-wise construction:

1. Each window has an *anchor*, a content-defined substring of about three quarters of its length.
   Adjacent windows with the same anchor form a *piece*. Equal windows have equal anchors.
2. Anchors are counted across the corpus, and pieces with a unique anchor are skipped.
3. The remaining pieces are grouped by the 128-bit hash of their anchor, which is replaced by a
   marker in the piece. Pieces are deduplicated, and a suffix array over the distinct pieces finds
   the repeats: suffixes whose common prefix with a neighbour spans a window.
4. The distinct pieces of a hot (very frequent) anchor would cause partition skew. They form a
   smaller corpus with shorter windows, which is partitioned recursively.
"""

from collections import defaultdict
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platemap.checkpoints import shared_root
from platemap.llm.arrays import (
    spans_to_mask,
    mask_to_spans,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from platemap.llm.corpus import Corpus, LogFrequencyLookup, get_block_id, stored
from platemap.llm.suffix_array import sorted_suffixes
from platemap.llm.texts import SPANS_TYPE, binary_array, byte_view

# Log2 of the piece count above which an anchor is hot and is partitioned recursively.
CROWDED_OCTAVE = 13

# Maximum difference in bytes between window and anchor length at each recursion depth.
_SLACKS = (96, 8, 0)

# This byte and those above it never occur in valid UTF-8.
_FIRST_MARKER = 0xF8

_WINDOW_BATCH_SIZE = 1 << 16

# ``places`` holds the byte offsets of a piece's occurrences within a block. ``spans`` holds the
# start offsets of its repeated windows, relative to the start of the piece.
_PIECE_SCHEMA = (
    "anchor bigint, anchor_rest bigint, piece binary, crowded boolean, "
    "block bigint, places array<int>"
)
_REPEAT_SCHEMA = f"receiver bigint, places array<int>, spans {SPANS_TYPE}"


@dataclass(frozen=True)
class _PartitionLevel:
    """Window partitioning parameters for one recursion depth."""

    window: int
    depth: int = 0

    @property
    def slack(self) -> int:
        return min(_SLACKS[self.depth], self.window // 3)

    @property
    def anchor_bytes(self) -> int:
        return self.window - self.slack

    @property
    def marker(self) -> bytes:
        return bytes([_FIRST_MARKER + self.depth])


def remove_repeated_bytes(
    docs: DataFrame, window: int = 400, work_dir: str | None = None
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that occurs more than once.

    Occurrences may overlap and may be in any document, but never cross document boundaries.
    Returns each row's ``doc_id``, ``n_bytes``, the maximal ``removed`` spans in bytes, and the
    ``kept`` bytes, which may begin or end inside a multi-byte character.

    Tasks write work files to ``work_dir``, which must be mounted on every executor. It defaults to
    the shared root if that is a mounted path; otherwise the files are held in memory.

    Null or empty text has no bytes. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. Extra columns are ignored, and empty input
    produces empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one byte")

    def remove_repeats(block: pa.RecordBatch, repeats: pa.Table) -> list:
        data, offsets = byte_view(block["text"])
        starts, ends = _expand_repeat_spans(repeats)
        is_removed = spans_to_mask(len(data), starts, ends + (window - 1))
        remaining_bytes = binary_array(
            data[~is_removed], sizes_to_offsets(~is_removed)[offsets]
        )
        return [
            block["doc_id"],
            np.diff(offsets),
            mask_to_spans(is_removed, offsets),
            remaining_bytes,
        ]

    corpus = Corpus.of(docs)
    repeats_df = _find_repeats(
        corpus, _PartitionLevel(window), work_dir or _mounted_folder(docs.sparkSession)
    )
    output_ddl = f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept binary"
    return corpus.revisit(repeats_df, remove_repeats, output_ddl)


def _find_repeats(
    corpus: Corpus, level: _PartitionLevel, work_dir: str | None
) -> DataFrame:
    """Return ``_REPEAT_SCHEMA`` rows identifying each block's repeated windows."""
    pieces_df = stored(
        corpus.visit_counted(
            lambda block: _select_anchors(block, level)[-1][:, 0].view(np.uint64),
            lambda block, log_freq_lookup: _emit_shared_pieces(
                block, log_freq_lookup, level
            ),
            _PIECE_SCHEMA,
        )
    )
    bucketed_df = pieces_df.filter("NOT crowded").withColumn(
        "receiver", F.pmod("anchor", corpus.buckets)
    )
    repeats_df = corpus.answer(
        bucketed_df,
        lambda bucket: _find_bucket_repeats(bucket, level, work_dir),
        _REPEAT_SCHEMA,
    )
    hot_df = pieces_df.filter("crowded")
    return (
        repeats_df
        if hot_df.isEmpty()
        else repeats_df.union(_find_hot_anchor_repeats(hot_df, level, work_dir))
    )


def _find_hot_anchor_repeats(
    pieces_df: DataFrame, level: _PartitionLevel, work_dir: str | None
) -> DataFrame:
    """Return ``_REPEAT_SCHEMA`` rows for hot anchors.

    Recursion stops at zero slack, where all pieces of an anchor are identical.
    """
    copy_count = F.sum(F.size("places")).alias("copies")
    distinct_df = stored(pieces_df.groupBy("anchor", "piece").agg(copy_count))
    full_span_expr = f"array(struct(0L AS start, bigint(length(piece) - {level.slack}) AS end)) spans"
    spans_df = distinct_df.filter("copies > 1").selectExpr(
        "anchor", "piece", full_span_expr
    )
    if level.slack:

        def get_piece_spans(block: pa.RecordBatch, repeats: pa.Table) -> list:
            _, offsets = byte_view(block["text"])
            is_repeated = spans_to_mask(offsets[-1], *_expand_repeat_spans(repeats))
            return [block["doc_id"], block["text"], mask_to_spans(is_repeated, offsets)]

        piece_corpus = Corpus.store(
            distinct_df.selectExpr("anchor AS doc_id", "piece AS text")
        )
        repeats_df = _find_repeats(
            piece_corpus, _PartitionLevel(level.slack + 1, level.depth + 1), work_dir
        )
        piece_spans_df = piece_corpus.revisit(
            repeats_df,
            get_piece_spans,
            f"anchor bigint, piece binary, spans {SPANS_TYPE}",
        )
        spans_df = spans_df.union(piece_spans_df.filter("size(spans) > 0"))
    joined_df = pieces_df.join(spans_df.hint("merge"), ["anchor", "piece"])
    return stored(joined_df.selectExpr("block AS receiver", "places", "spans"))


def _expand_repeat_spans(repeats: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``_REPEAT_SCHEMA`` rows into block-relative span starts and ends per occurrence."""
    positions, spans = (repeats[name].combine_chunks() for name in ("places", "spans"))
    spans = spans.take(positions.value_parent_indices())
    piece_offsets = positions.flatten().take(spans.value_parent_indices()).to_numpy()
    starts, ends = spans.flatten().flatten()
    return piece_offsets + starts.to_numpy(), piece_offsets + ends.to_numpy()


def _select_anchors(
    block: pa.RecordBatch, level: _PartitionLevel
) -> tuple[np.ndarray, ...]:
    """Return each piece's first window, window count, anchor offset and two-part anchor hash.

    At recursive levels, ``doc_id`` holds the parent anchor's hash and is used as the hash seed.
    """
    data, offsets = byte_view(block["text"])
    ends = np.maximum(offsets[1:] - level.window + 1, offsets[:-1])
    anchor_starts = _minimizers(data, level)
    anchor_starts[~spans_to_mask(len(data), offsets[:-1], ends)] = -1
    piece_starts, window_counts = find_runs(anchor_starts)
    piece_starts, window_counts = (
        piece_starts[anchor_starts[piece_starts] >= 0],
        window_counts[anchor_starts[piece_starts] >= 0],
    )

    seeds = (
        block["doc_id"].to_numpy() if level.depth else np.zeros(len(block), np.int64)
    )
    seeds = seeds.view(np.uint64)[
        np.searchsorted(offsets, piece_starts, side="right") - 1
    ]
    text = data.tobytes()
    anchor_size = level.anchor_bytes
    digests = bytearray()
    for start, seed in zip(anchor_starts[piece_starts].data, seeds.data):
        digests += xxhash.xxh3_128_digest(text[start : start + anchor_size], seed)
    return (
        piece_starts,
        window_counts,
        anchor_starts[piece_starts],
        np.frombuffer(digests, np.int64).reshape(-1, 2),
    )


def _minimizers(data: np.ndarray, level: _PartitionLevel) -> np.ndarray:
    """Return each window's anchor offset: the leftmost candidate with the lowest prefix hash."""
    padded = np.concatenate([data, np.zeros(level.slack + 8, np.uint8)])
    prefixes = np.ndarray(len(data) + level.slack, "<u8", padded, strides=(1,))
    multiplier = np.uint64(0x9E3779B97F4A7C15) << np.uint64(
        8 * max(8 - level.anchor_bytes, 0)
    )
    anchor_starts = np.empty(len(data), np.int32)
    for start in range(0, len(data), _WINDOW_BATCH_SIZE):
        hashes = prefixes[start : start + _WINDOW_BATCH_SIZE + level.slack] * multiplier
        minima = hashes >> 32 << 32 | np.arange(
            start, start + len(hashes), dtype=np.uint64
        )
        lookahead = 0
        while step := min(lookahead + 1, level.slack - lookahead):
            minima = np.minimum(minima[:-step], minima[step:])
            lookahead = lookahead + step
        anchor_starts[start : start + len(minima)] = minima
    return anchor_starts


def _emit_shared_pieces(
    block: pa.RecordBatch, log_freq_lookup: LogFrequencyLookup, level: _PartitionLevel
) -> list:
    """Return ``_PIECE_SCHEMA`` columns for a block's distinct pieces with a non-unique anchor."""
    piece_starts, window_counts, anchor_starts, anchor_hashes = _select_anchors(
        block, level
    )
    log_freqs = log_freq_lookup(anchor_hashes[:, 0].view(np.uint64))
    piece_ends = piece_starts + window_counts + (level.window - 1)
    columns = (
        piece_starts,
        anchor_starts,
        anchor_starts + level.anchor_bytes,
        piece_ends,
        *anchor_hashes.T,
        log_freqs > CROWDED_OCTAVE,
    )
    text = byte_view(block["text"])[0].tobytes()
    marker = level.marker
    positions_by_piece = defaultdict(list)
    for start, anchor_start, anchor_end, end, hash_prefix, hash_suffix, is_hot in zip(
        *(c[log_freqs > 0].data for c in columns)
    ):
        positions_by_piece[
            hash_prefix,
            hash_suffix,
            text[start:anchor_start] + marker + text[anchor_end:end],
            is_hot,
        ].append(start)
    key_columns = [[key[field] for key in positions_by_piece] for field in range(4)]
    return [
        *key_columns,
        np.full(len(positions_by_piece), get_block_id(block)),
        list(positions_by_piece.values()),
    ]


def _find_bucket_repeats(
    bucket: pa.Table, level: _PartitionLevel, work_dir: str | None
) -> list:
    """Return ``_REPEAT_SCHEMA`` columns for one bucket, which holds all pieces of its anchors."""
    bucket = bucket.combine_chunks().to_batches()[0]
    content_ids = bucket["piece"].dictionary_encode().indices.to_numpy()
    anchor_hashes = bucket["anchor"].to_numpy(), bucket["anchor_rest"].to_numpy()
    order = np.lexsort((content_ids, *anchor_hashes))
    bucket, content_ids, anchor_hashes = (
        bucket.take(order),
        content_ids[order],
        [part[order] for part in anchor_hashes],
    )

    run_starts, run_lengths = find_runs(*anchor_hashes, content_ids)
    pieces = bucket["piece"].take(run_starts)
    has_duplicates = (
        np.add.reduceat(bucket["places"].value_lengths().to_numpy(), run_starts) > 1
    )
    _, n_variants = find_runs(*(part[run_starts] for part in anchor_hashes))
    anchor_ids = np.repeat(np.arange(len(n_variants)), n_variants)
    is_unresolved = ((n_variants > 1) & (np.bincount(anchor_ids, ~has_duplicates) > 0))[
        anchor_ids
    ]

    _, offsets = byte_view(pieces)
    is_repeated = spans_to_mask(
        offsets[-1],
        offsets[:-1][has_duplicates],
        offsets[1:][has_duplicates] - level.slack,
    )
    unresolved_indices = np.flatnonzero(is_unresolved)
    piece_indices, starts = _find_repeated_windows(
        pieces.take(unresolved_indices), anchor_ids[unresolved_indices], level, work_dir
    )
    is_repeated[offsets[unresolved_indices[piece_indices]] + starts] = True

    spans = mask_to_spans(is_repeated, offsets).take(
        np.repeat(np.arange(len(run_starts)), run_lengths)
    )
    rows_with_repeats = np.flatnonzero(spans.value_lengths())
    return [
        column.take(rows_with_repeats)
        for column in (bucket["block"], bucket["places"], spans)
    ]


def _find_repeated_windows(
    pieces: pa.BinaryArray,
    anchor_ids: np.ndarray,
    level: _PartitionLevel,
    work_dir: str | None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the piece index and start of each window shared by pieces with the same anchor.

    All pieces are indexed in one suffix array. Each marker is followed by its anchor id, and every
    window contains the marker, so windows with different anchors cannot match.
    """
    n_digits = len(f"{anchor_ids.max(initial=0):x}")
    tagged_pieces = [
        piece.replace(level.marker, level.marker + b"%0*x" % (n_digits, anchor_id))
        for piece, anchor_id in zip(pieces.to_pylist(), anchor_ids.tolist())
    ]
    data, offsets = byte_view(pa.array(tagged_pieces, pa.binary()))
    is_repeated = np.zeros(len(data), bool)
    prev_suffix = 0
    for entries in sorted_suffixes(data, offsets, work_dir):
        suffixes = np.append(prev_suffix, entries["suffix"])
        match_indices = np.flatnonzero(entries["common"] > level.slack + n_digits)
        is_repeated[
            suffixes[concat_ranges(match_indices, np.full(len(match_indices), 2))]
        ] = True
        prev_suffix = suffixes[-1]
    starts = np.flatnonzero(is_repeated)
    piece_indices = np.searchsorted(offsets, starts, side="right") - 1
    return piece_indices, starts - offsets[piece_indices]


def _mounted_folder(spark: SparkSession) -> str | None:
    shared_uri = urlparse(shared_root(spark))
    return unquote(shared_uri.path) if shared_uri.scheme == "file" else None
