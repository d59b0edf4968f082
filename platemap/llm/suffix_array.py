"""Column-wise, external-memory suffix array construction for many short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). A file stores the suffixes
processed so far in sorted order, each with its preceding symbol (the Burrows-Wheeler transform, or
BWT) and the length of its longest common prefix (LCP) with the previous suffix. Each round extends
every string by one symbol to the left in a single sequential scan, which merges the new suffixes
into the next file and computes the insertion positions of their extensions. Only one chunk of a
file is in memory at a time.
"""

import io
import tempfile
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import numpy as np

CHUNK_ENTRIES = 1 << 16

# ``before`` is the preceding byte plus one, or 0 at the start of a string.
ENTRY_DTYPE = np.dtype(
    [("before", "u1"), ("common", "<u2"), ("suffix", "<u4")], align=True
)
MAX_LENGTH = np.iinfo(np.uint16).max


def sorted_suffixes(
    data: np.ndarray, offsets: np.ndarray, work_dir: str | None = None
) -> Iterator[np.ndarray]:
    """Yield sorted ``ENTRY_DTYPE`` chunks covering every non-empty suffix of the input strings.

    ``offsets`` delimits the strings in ``data``, which must not contain the byte 255. The
    ``suffix`` field is an offset into ``data``. Equal suffixes preserve the order of their strings.
    The two work files are created in ``work_dir``, or in memory if it is not set.
    """
    if np.diff(offsets).max(initial=0) > MAX_LENGTH or data.max(initial=0) == 255:
        raise ValueError(
            f"strings must have at most {MAX_LENGTH} bytes, each below 255"
        )
    with _open_work_file(work_dir) as current_file, _open_work_file(
        work_dir
    ) as next_file:
        string_starts, suffixes, rows = (
            offsets[:-1],
            offsets[1:],
            np.arange(len(offsets) - 1),
        )
        prev_lcp = next_lcp = np.zeros_like(rows)
        while len(rows):
            new_entries = np.zeros(len(rows), ENTRY_DTYPE)
            active = np.flatnonzero(suffixes > string_starts)
            new_entries["suffix"], new_entries["common"] = suffixes, prev_lcp
            new_entries["before"][active] = data[suffixes[active] - 1] + 1
            merged = _merge_entries(
                current_file, next_file, rows, new_entries, next_lcp
            )
            ranks, prev_lcp, next_lcp = _locate_extended_suffixes(
                merged, rows[active], new_entries["before"][active]
            )

            order = np.argsort(ranks)
            string_starts, suffixes = (
                string_starts[active[order]],
                suffixes[active[order]] - 1,
            )
            rows, prev_lcp, next_lcp = (
                ranks[order] + len(offsets) - 1,
                prev_lcp[order],
                next_lcp[order],
            )
            current_file, next_file = next_file, current_file
        yield from _read_chunks(current_file, first=len(offsets) - 1)


def _locate_extended_suffixes(
    chunks: Iterable[np.ndarray], rows: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the sort positions of the suffixes at ``rows`` after prepending ``symbols``.

    ``rows`` must be ascending. Returns each extended suffix's rank among the non-empty suffixes,
    and its LCP with its predecessor and successor. Those neighbours extend the nearest rows with
    the same BWT symbol, so each LCP is one more than the minimum LCP over the intervening range.
    """
    ranks, prev_lcp, next_lcp = np.zeros((3, len(rows)), np.int64)
    symbol_counts = np.zeros(256, np.int64)
    chunk_offset = 0
    # State carried across chunks: each symbol's last row, and the LCP minima between those rows.
    carry_bwt = np.zeros(0, np.uint8)
    carry_lcp = np.zeros(0, np.uint16)
    pending_queries, pending_positions = np.zeros((2, 0), np.int64)
    for chunk in chunks:
        bwt = np.concatenate([carry_bwt, chunk["before"]])
        lcp = np.concatenate([carry_lcp, chunk["common"], np.zeros(1, np.uint16)])
        chunk_queries = np.arange(
            *np.searchsorted(rows, [chunk_offset, chunk_offset + len(chunk)])
        )
        queries = np.concatenate([pending_queries, chunk_queries])
        positions = np.concatenate(
            [pending_positions, rows[chunk_queries] - chunk_offset + len(carry_bwt)]
        )

        symbol_order = np.argsort(bwt, kind="stable")
        bucket_starts = np.searchsorted(
            bwt, np.arange(256, dtype=np.uint8), sorter=symbol_order
        )
        bucket_ends = np.append(bucket_starts[1:], len(bwt))
        is_queried = np.zeros(len(bwt), bool)
        sorted_positions = np.empty(len(positions), np.int64)
        is_queried[positions], query_symbols = True, symbols[queries]
        sorted_positions[np.argsort(query_symbols, kind="stable")] = np.flatnonzero(
            is_queried.take(symbol_order)
        )

        symbol_counts[carry_bwt] -= 1
        ranks[queries] = (
            symbol_counts[query_symbols]
            + sorted_positions
            - bucket_starts[query_symbols]
        )
        symbol_counts += bucket_ends - bucket_starts
        has_prev = sorted_positions > bucket_starts[query_symbols]
        has_next = sorted_positions + 1 < bucket_ends[query_symbols]
        prev_lcp[queries[has_prev]] = (
            _range_minima(
                lcp, symbol_order[sorted_positions[has_prev] - 1], positions[has_prev]
            )
            + 1
        )
        next_lcp[queries[has_next]] = (
            _range_minima(
                lcp, positions[has_next], symbol_order[sorted_positions[has_next] + 1]
            )
            + 1
        )

        last_rows = np.sort(symbol_order[bucket_ends[bucket_ends > bucket_starts] - 1])
        carry_bwt = bwt[last_rows]
        carry_lcp = _range_minima(lcp, np.append(-1, last_rows[:-1]), last_rows)
        pending_queries = queries[~has_next]
        pending_positions = np.searchsorted(last_rows, positions[~has_next])
        chunk_offset += len(chunk)
    symbol_counts[0] = 0
    return (
        ranks + (np.cumsum(symbol_counts) - symbol_counts)[symbols],
        prev_lcp,
        next_lcp,
    )


def _range_minima(
    values: np.ndarray, lower: np.ndarray, upper: np.ndarray
) -> np.ndarray:
    """Return the minimum of each range ``(lower, upper]``. Ranges are ascending and may overlap."""
    # In reverse order the gaps between ranges are empty, so ``reduceat`` does not scan them.
    bounds = np.column_stack([lower, upper])[::-1].ravel() + 1
    return np.minimum.reduceat(values, bounds)[::2][::-1]


def _merge_entries(
    source: BinaryIO,
    target: BinaryIO,
    rows: np.ndarray,
    new_entries: np.ndarray,
    next_lcp: np.ndarray,
) -> Iterator[np.ndarray]:
    """Merge ``source`` with ``new_entries`` at ``rows``, updating each successor's LCP.

    Each merged chunk is written to ``target`` and yielded.
    """
    target.seek(0)
    source_rows = rows - np.arange(len(rows))
    chunk_offset = 0
    n_inserted = 0
    for chunk in _read_chunks(source):
        insert_slice = slice(
            n_inserted, np.searchsorted(source_rows, chunk_offset + len(chunk))
        )
        positions = rows[insert_slice] - chunk_offset - n_inserted
        is_existing = np.ones(len(chunk) + len(positions), bool)
        is_existing[positions] = False
        merged = np.empty(len(is_existing), np.uint64)
        merged[is_existing], merged[positions] = chunk.view(np.uint64), new_entries[
            insert_slice
        ].view(np.uint64)
        merged.view(ENTRY_DTYPE)["common"][positions + 1] = next_lcp[insert_slice]
        target.write(merged)
        yield merged.view(ENTRY_DTYPE)
        chunk_offset = chunk_offset + len(chunk)
        n_inserted = insert_slice.stop
    if n_inserted < len(new_entries):
        target.write(new_entries[n_inserted:].view(np.uint64))
        yield new_entries[n_inserted:]


def _read_chunks(file: BinaryIO, first: int = 0) -> Iterator[np.ndarray]:
    file.seek(first * ENTRY_DTYPE.itemsize)
    while chunk := file.read(CHUNK_ENTRIES * ENTRY_DTYPE.itemsize):
        yield np.frombuffer(chunk, ENTRY_DTYPE)


def _open_work_file(work_dir: str | None) -> BinaryIO:
    return tempfile.TemporaryFile(dir=work_dir) if work_dir else io.BytesIO()
