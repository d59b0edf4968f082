"""Byte-level BPE encoding and decoding using the ranks from a ``.tiktoken`` file.

Texts are split into pre-tokens, and each distinct pre-token in a slice is encoded once, in two
stages. A minimal perfect hash resolves pre-tokens that are already in the vocabulary. The rest
become linked lists of bytes, whose adjacent pairs are merged from a min-heap, lowest rank first
and leftmost on a tie. No shuffle is needed; only the vocabulary is shipped to the tasks.
"""

import base64
import heapq
import sys
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemap.llm.arrays import (
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    find_runs,
    span_hashes,
)
from platemap.llm.perfect_hash import PerfectHash
from platemap.llm.texts import byte_view, map_texts

# Pre-tokenization pattern used with the public byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Larger slices benefit more from pre-token deduplication.
_SLICE_BYTES = 6 << 20
_DECODE_BATCH_SIZE = 1 << 20

# Out-of-vocabulary pre-tokens shorter than one of these widths are padded to that width and
# merged in vectorized batches of up to _MERGE_BATCH_BYTES.
_WIDTHS = (8, 16, 32, 64, 128)
_MERGE_BATCH_BYTES = 1 << 17

_NO_RANK = (1 << 31) - 1
_UNASSIGNED = "\uffff"


class Vocabulary:
    """The vocabulary of a byte-level BPE model. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        by_id = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )
        self._ranks = dict(ranks)
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])

        self._token_ids = np.array(list(ranks.values()), np.int32)
        self._token_hash = PerfectHash(_hash_pieces(pa.array(list(ranks), pa.binary())))

        # The final entry is a sentinel for a pair of empty slots; it keeps the table non-empty.
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        } | {-1: _NO_RANK}
        self._pairs = np.array(list(merges), np.int64)
        self._pair_ranks = np.array(list(merges.values()), np.int64)
        self._pair_hash = PerfectHash(self._pairs.view(np.uint64))

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a rank file with one Base64 token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each pre-token."""
        data, offsets = byte_view(pieces)
        starts, sizes = offsets[:-1], np.diff(offsets)
        ids_by_pos = np.full(len(data), -1, np.int32)

        candidate_ids = self._token_ids[self._token_hash.find(_hash_pieces(pieces))]
        in_vocab = pc.equal(self.tokens.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        ids_by_pos[starts[in_vocab]] = candidate_ids[in_vocab]

        misses = np.flatnonzero(~in_vocab)
        tiers = np.searchsorted(_WIDTHS, sizes[misses], side="right")
        for tier, width in enumerate(_WIDTHS):
            indices, batch_size = misses[tiers == tier], _MERGE_BATCH_BYTES // width
            for batch in (
                indices[i : i + batch_size] for i in range(0, len(indices), batch_size)
            ):
                positions = concat_ranges(starts[batch], sizes[batch])
                ids_by_pos[positions] = self._merge_many(
                    data[positions], sizes[batch], width
                )
        for miss in misses[tiers == len(_WIDTHS)]:
            for pos, token_id in self._merge_one(pieces[miss].as_py()):
                ids_by_pos[starts[miss] + pos] = token_id

        token_starts = np.flatnonzero(ids_by_pos >= 0)
        return to_list_array(
            np.searchsorted(token_starts, offsets), ids_by_pos[token_starts]
        )

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, or to null if it is null or has an unknown id."""
        flat = ids.flatten()
        sizes = ids.value_lengths().fill_null(0).to_numpy()
        valid = pc.and_(pc.greater_equal(flat, 0), pc.less(flat, len(self.tokens)))
        tokens = to_list_array(
            sizes_to_offsets(sizes), self.tokens.take(pc.if_else(valid, flat, None))
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _merge_one(self, piece: bytes) -> Iterator[tuple[int, int]]:
        """Merge one pre-token of any length in O(n log n), returning (offset, token id) pairs."""
        size, heap = len(piece), []
        next_pos = array("i", range(1, size + 2))
        prev_pos = array("i", range(-1, size))
        # Current rank of the pair at each position. Heap entries with a different rank are stale.
        pair_ranks = array("i", [_NO_RANK]) * size

        def push_pair(left: int) -> None:
            pair = (
                piece[left : next_pos[next_pos[left]]]
                if next_pos[left] < size
                else None
            )
            pair_ranks[left] = rank = self._ranks.get(pair, _NO_RANK)
            if rank != _NO_RANK:
                heapq.heappush(heap, rank << 32 | left)

        for pos in range(size):
            push_pair(pos)
        while heap:
            rank, left = divmod(heapq.heappop(heap), 1 << 32)
            if pair_ranks[left] == rank:
                right = next_pos[left]
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                next_pos[right], pair_ranks[right] = -1, _NO_RANK
                push_pair(left)
                if left:
                    push_pair(prev_pos[left])
        return (
            (i, self._ranks[piece[i : next_pos[i]]])
            for i in range(size)
            if next_pos[i] >= 0
        )

    def _merge_many(
        self, data: np.ndarray, sizes: np.ndarray, width: int
    ) -> np.ndarray:
        """Merge a batch of short pre-tokens, returning the token id starting at each byte, or -1.

        Each pre-token is padded to ``width`` slots, the last always empty, and gets a tournament
        heap: a leaf holds its pair's rank and position, and a parent the minimum of its children.
        The heaps are subtrees of one array, so each iteration pops from all of them at once.
        """
        n_pieces, n_slots = len(sizes), len(sizes) * width
        occupied = concat_ranges(np.arange(n_pieces) * width, sizes)
        ids = np.full(n_slots, -1)
        ids[occupied] = self._byte_ids[data]
        next_pos = np.roll(np.arange(n_slots), -1)
        prev_pos = np.roll(np.arange(n_slots), 1)

        def make_entries(left: np.ndarray) -> np.ndarray:
            pairs = ids[left] << 32 | ids[next_pos[left]]
            indices = self._pair_hash.find(pairs.view(np.uint64))
            ranks = np.where(
                self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
            )
            return ranks << 32 | left

        heap = np.full(2 * n_slots, _NO_RANK << 32)
        heap[n_slots + occupied] = make_entries(occupied)
        levels = [n_slots >> height for height in range(1, width.bit_length())]
        for level in levels:
            children = heap[2 * level : 4 * level]
            heap[level : 2 * level] = np.minimum(children[::2], children[1::2])

        roots = np.arange(n_pieces, 2 * n_pieces)
        while len(roots := roots[heap[roots] < _NO_RANK << 32]):
            min_entries = heap[roots]
            left = min_entries & 0xFFFFFFFF
            right = next_pos[left]
            ids[left], ids[right] = min_entries >> 32, -1
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            stale = np.concatenate([prev_pos[left], left])
            heap[n_slots + stale], heap[n_slots + right] = (
                make_entries(stale),
                _NO_RANK << 32,
            )
            nodes = n_slots + np.concatenate([stale, right])
            for _ in levels:
                parent_entries = np.minimum(heap[nodes], heap[nodes ^ 1])
                nodes >>= 1
                heap[nodes] = parent_entries
        return ids[occupied]


class _PreTokenizer:
    """Splits texts into pre-tokens using a regex pattern.

    The ``regex`` package recognizes letters and numbers newer than the Unicode tables in Arrow and
    tiktoken. For consistency with those libraries, they are matched as unassigned characters.
    """

    def __init__(self, pattern: str) -> None:
        all_chars = (
            np.arange(sys.maxunicode, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "ignore")
        )
        alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
        newer_chars = alnum_chars.filter(
            pc.invert(pc.utf8_is_printable(alnum_chars))
        ).to_pylist()
        codes = np.array([ord(character) for character in (*newer_chars, _UNASSIGNED)])
        starts, sizes = find_runs(codes - np.arange(len(codes)))
        spans = (
            f"{chr(code)}-{chr(code + size - 1)}"
            for code, size in zip(codes[starts], sizes)
        )
        self._pattern = regex.compile(pattern)
        self._newer = f"[{''.join(spans)}]"

    def split(self, texts: pa.StringArray) -> Iterator[list[str]]:
        """Yield the pre-tokens of each text."""
        for text, masked in zip(
            texts, pc.replace_substring_regex(texts, self._newer, _UNASSIGNED)
        ):
            text, masked = text.as_py(), masked.as_py()
            if text == masked:
                yield self._pattern.findall(text)
            else:
                yield [
                    text[slice(*match.span())]
                    for match in self._pattern.finditer(masked)
                ]


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text, returning ``doc_id`` and token ``ids`` without special tokens.

    Each match of ``pattern``, which must have no capturing groups, is encoded independently. With
    ``round_trip``, the same worker also decodes the ids into a binary ``decoded`` column.

    Null or empty text produces no token ids. Duplicate rows and null document ids are encoded
    normally, extra columns are ignored, and empty input produces empty output.
    """
    splitter = _PreTokenizer(pattern)

    def encode_batch(texts: pa.StringArray) -> list[pa.Array]:
        pre_tokens = [
            pa.array(text_pieces, pa.string()) for text_pieces in splitter.split(texts)
        ]
        pieces = pa.concat_arrays(pre_tokens).cast(pa.binary()).dictionary_encode()
        ids_by_piece = vocabulary.encode(pieces.dictionary).take(pieces.indices)
        text_offsets = sizes_to_offsets(
            [len(text_pieces) for text_pieces in pre_tokens]
        )
        ids = to_list_array(
            ids_by_piece.offsets.to_numpy()[text_offsets], ids_by_piece.values
        )
        return [ids, vocabulary.decode(ids)] if round_trip else [ids]

    schema_ddl = "ids array<int>, decoded binary" if round_trip else "ids array<int>"
    return map_texts(docs, encode_batch, schema_ddl, _SLICE_BYTES)


def decode(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode a column of token ids to bytes using ``Vocabulary.decode``."""

    @F.arrow_udf("binary")
    def decoded(batch: pa.Array) -> pa.Array:
        starts, counts = find_runs(batch.offsets.to_numpy()[:-1] // _DECODE_BATCH_SIZE)
        chunks = [
            vocabulary.decode(batch.slice(*row_range))
            for row_range in zip(starts, counts)
        ]
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    return decoded(ids)


def _hash_pieces(pieces: pa.BinaryArray) -> np.ndarray:
    data, offsets = byte_view(pieces)
    return span_hashes(data, offsets[:-1], offsets[1:])
