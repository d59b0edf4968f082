"""NumPy helpers for ragged arrays and 64-bit hashing."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which every column is constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside any of the half-open spans."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.add.at(deltas, ends, np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def mask_to_spans(mask: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Return the ``start`` and ``end`` of maximal true runs in each group between ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
    span_offsets = np.searchsorted(starts, offsets)
    group_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - group_starts, ends - group_starts], ["start", "end"]
    )
    return to_list_array(span_offsets, spans)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` at ``offsets`` into an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each span of the byte array ``data``, read in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    chunk_counts = (sizes + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    bytes_left = (np.repeat(ends, chunk_counts) - chunk_starts).view(np.uint64)
    chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(bytes_left, 8))
    prefix_sums = np.zeros(len(chunks) + 1, np.uint64)
    np.cumsum(mix64(chunks ^ mix64(bytes_left)), out=prefix_sums[1:])
    return np.diff(prefix_sums[sizes_to_offsets(chunk_counts)])


def ngram_hashes(
    token_hashes: np.ndarray, starts: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Combine the ``token_hashes`` at ``offsets`` from each start into a 64-bit n-gram hash."""
    multipliers = mix64(np.array(offsets, np.uint64) + np.uint64(seed << 32)) | 1
    total = np.zeros(len(starts), np.uint64)
    for offset, multiplier in zip(offsets, multipliers):
        total += token_hashes[offset:].take(starts) * multiplier
    return mix64(total)
