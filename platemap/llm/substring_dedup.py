"""Substring deduplication by recompression, keeping the first occurrence of each passage.

1. Recompression assigns every word window a high-level symbol that depends only on its words.
   Adjacent windows share symbols, so there are far fewer symbols than windows.
2. Symbols are counted across the corpus. A window with a unique symbol cannot be a duplicate.
3. The remaining windows are verified by a fingerprint of all their words. Each block deduplicates
   locally first, so even a very frequent passage emits only one candidate per block.
4. All candidates except the earliest are sent back to their blocks, which remove the words.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from platemap.llm.arrays import (
    spans_to_mask,
    ngram_hashes,
    to_list_array,
    mask_to_spans,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
)
from platemap.llm.corpus import (
    PACKET_SCHEMA,
    Corpus,
    LogFrequencyLookup,
    get_block_id,
    hash_bucket,
    pack_records,
    unpack_records,
)
from platemap.llm.recompression import window_symbols
from platemap.llm.texts import SPANS_TYPE, Words, binary_array, byte_view, slice_batch

# ``place`` is a word offset within a block. Its bitwise complement marks a known duplicate window.
_CANDIDATE_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("place", "<i4"), ("doc_id", "<i8")]
)
_REPEAT_DTYPE = np.dtype([("place", "<i4"), ("windows", "<i4")])

_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame, window: int = 20, keep_layout: bool = True
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier.

    Words are split on ASCII whitespace and compared without normalization. Earlier means a smaller
    ``doc_id``, or an earlier start in the same document. Windows are compared on the original
    input, using 64-bit fingerprints within buckets of bounded size.

    Returns each row's ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` spans in words, and
    the remaining ``text``. If ``keep_layout`` is false, its words are joined by single spaces.

    Null or empty text has no words. Ties on ``doc_id`` are broken by read order, so a duplicate row
    has its windows removed; null ids sort last. Extra columns are ignored, and empty input produces
    empty output.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    corpus = Corpus.of(docs)
    n_buckets = corpus.buckets
    candidates_df = corpus.visit_counted(
        lambda block: np.concatenate(
            [symbol_hashes for _, symbol_hashes, _, _ in _parse_block(block, window)]
        ),
        lambda block, log_freq_lookup: _emit_candidates(
            block, log_freq_lookup, window, n_buckets
        ),
        PACKET_SCHEMA,
    )
    return corpus.revisit(
        corpus.answer(candidates_df, _find_repeats),
        lambda block, packets: _remove_repeats(block, packets, window, keep_layout),
        f"doc_id bigint, n_words bigint, n_removed bigint, removed {SPANS_TYPE}, text string",
    )


def _parse_block(block: pa.RecordBatch, window: int) -> Iterator[tuple]:
    """Yield each slice's words and each selected symbol's hash, first window and window count."""
    for batch_slice in slice_batch(block):
        words = Words.of(batch_slice["text"])
        window_starts = words.windows(window)
        occurrences, symbol_hashes = window_symbols(words.hashes, window)
        run_starts, run_lengths = find_runs(occurrences[window_starts])
        yield words, symbol_hashes[
            occurrences[window_starts[run_starts]]
        ], window_starts[run_starts], run_lengths


def _emit_candidates(
    block: pa.RecordBatch,
    log_freq_lookup: LogFrequencyLookup,
    window: int,
    n_buckets: int,
) -> list:
    """Build candidate packets for windows with a non-unique symbol, flagging local duplicates."""
    words, symbol_hashes, first_windows, window_counts = zip(
        *_parse_block(block, window)
    )
    tokens = np.concatenate([slice_words.hashes for slice_words in words])
    slice_offsets = sizes_to_offsets([len(slice_words.starts) for slice_words in words])
    first_windows = np.concatenate(
        [starts + offset for starts, offset in zip(first_windows, slice_offsets)]
    )
    is_shared = log_freq_lookup(np.concatenate(symbol_hashes)) > 0
    positions = concat_ranges(
        first_windows[is_shared], np.concatenate(window_counts)[is_shared]
    )

    word_counts = np.concatenate([slice_words.counts for slice_words in words])
    doc_ids = np.repeat(block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), word_counts)[
        positions
    ]
    fingerprints, partition_hashes = (
        ngram_hashes(tokens, positions, range(window), seed) for seed in range(2)
    )
    is_duplicate = _duplicate_mask(fingerprints, doc_ids, positions)
    block_id = get_block_id(block)
    bucket_ids = np.where(
        is_duplicate,
        hash((block_id,)) % n_buckets,
        hash_bucket(partition_hashes, n_buckets),
    )
    fields = (
        np.where(is_duplicate, 0, fingerprints),
        np.where(is_duplicate, ~positions, positions),
        doc_ids,
    )
    return pack_records(block_id, bucket_ids, _CANDIDATE_DTYPE, *fields)


def _find_repeats(packets: pa.Table) -> list:
    """Find the duplicate candidates in one bucket and return packets for their source blocks."""
    block_ids, candidates = unpack_records(packets.sort_by("sender"), _CANDIDATE_DTYPE)
    is_duplicate = candidates["place"] < 0
    positions = np.where(is_duplicate, ~candidates["place"], candidates["place"])
    unresolved_indices = np.flatnonzero(~is_duplicate)
    unresolved = candidates[unresolved_indices]
    is_duplicate[unresolved_indices] = _duplicate_mask(
        unresolved["fingerprint"], unresolved["doc_id"], unresolved_indices
    )
    block_ids = block_ids[is_duplicate]
    positions = positions[is_duplicate]
    run_starts, run_lengths = find_runs(
        block_ids, positions - np.arange(len(positions))
    )
    return pack_records(
        packets["receiver"][0].as_py(),
        block_ids[run_starts],
        _REPEAT_DTYPE,
        positions[run_starts],
        run_lengths,
    )


def _duplicate_mask(
    fingerprints: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Flag all but the first window per fingerprint, ordered by id and then by unique position."""
    group_ids = pa.array(fingerprints).dictionary_encode().indices.to_numpy()
    min_doc_id, min_position = np.full((2, len(group_ids)), _MAX_DOC_ID)
    np.minimum.at(min_doc_id, group_ids, doc_ids)
    np.minimum.at(
        min_position,
        group_ids,
        np.where(doc_ids == min_doc_id[group_ids], positions, _MAX_DOC_ID),
    )
    return positions != min_position[group_ids]


def _remove_repeats(
    block: pa.RecordBatch, packets: pa.Table, window: int, keep_layout: bool
) -> list:
    words = Words.of(block["text"])
    _, repeats = unpack_records(packets, _REPEAT_DTYPE)
    ends = repeats["place"] + repeats["windows"] + (window - 1)
    is_removed = spans_to_mask(len(words.starts), repeats["place"], ends)
    output_word_offsets = sizes_to_offsets(~is_removed)[words.offsets]
    if keep_layout:
        keep_mask = ~spans_to_mask(
            len(words.data), words.starts[repeats["place"]], words.ends[ends - 1]
        )
        texts = binary_array(
            words.data[keep_mask],
            sizes_to_offsets(keep_mask)[byte_view(block["text"])[1]],
        )
    else:
        texts = pc.binary_join(
            to_list_array(output_word_offsets, words.values().filter(~is_removed)), b" "
        )
    n_removed = words.counts - np.diff(output_word_offsets)
    spans = mask_to_spans(is_removed, words.offsets)
    return [block["doc_id"], words.counts, n_removed, spans, texts]
