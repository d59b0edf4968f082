"""Document fingerprints from polynomial prefix hashes (Karp and Rabin, 1987).

A single pass hashes every prefix of a text. Any span can then be hashed by subtraction, and the
longest common extension of two positions found by binary search. A *fingerprint* stores the hashes
of selected prefixes and suffixes, plus a sample of span hashes, so texts can be compared using only
their fingerprints. No shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platemap.llm.arrays import sizes_to_offsets, concat_ranges
from platemap.llm.columns import let
from platemap.llm.texts import (
    arrow_schema,
    binary_array,
    byte_view,
    doc_id,
    map_texts,
    slice_batch,
    sanitize_text,
)

# Two primes below 2^32, and the polynomial base for each.
_MODULI = np.array([[4_294_967_291], [4_294_967_279]], np.uint64)
_BASES = (2_654_435_761, 3_266_489_917)

# Prefix and suffix lengths hashed in a fingerprint: every length up to 8, then four per doubling.
PREFIX_LENGTHS = np.array(
    [1, 2, 3, *(step << power for power in range(29) for step in range(4, 8))]
)

# The hashes of all spans of length SPAN are partitioned into bins, and a fingerprint keeps 16 bits
# of each bin's minimum (one permutation hashing; Li, Owen and Zhang, 2012).
SPAN, BINS = 24, 64
_EMPTY_BIN = "ffff"
_SPANS_AT_ONCE = 1 << 15


class PrefixHashes:
    """Modular prefix hashes for a batch of texts, indexed by code point in their concatenation."""

    def __init__(self, texts: pa.Array, powers: "Powers") -> None:
        code_points = np.frombuffer(
            str(byte_view(texts)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        self.offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
        base_powers, self._falling = powers.up_to(len(code_points))
        terms = (
            (code_points + np.uint64(1)) * base_powers[:, : len(code_points)] % _MODULI
        )
        self._prefixes = np.zeros((len(_MODULI), len(code_points) + 1), np.uint64)
        np.cumsum(terms, axis=1, out=self._prefixes[:, 1:])

    def bounds(self, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text start and end offsets for each of ``n_columns`` concatenated columns."""
        return self.offsets[:-1].reshape(n_columns, -1), self.offsets[1:].reshape(
            n_columns, -1
        )

    def spans(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span."""
        at_start, at_end = (
            self._prefixes.take(pos, axis=1) for pos in (starts, starts + lengths)
        )
        inverses = np.stack([powers.take(starts) for powers in self._falling])
        upper, lower = (at_end - at_start) % _MODULI * inverses % _MODULI
        return upper << 32 | lower

    def extensions(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return each position pair's longest common extension in code points, up to its limit."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            length = (low + high + 1) // 2
            shift = length if backward else 0
            equal = self.spans(left - shift, length) == self.spans(
                right - shift, length
            )
            low = np.where(equal, length, low)
            high = np.where(equal, high, length - 1)
        return low

    def fingerprints(self) -> pa.StringArray:
        """Return ``length:hash:prefixes:suffixes:sample`` for each text, with hashes in hex."""
        starts = self.offsets[:-1]
        ends = self.offsets[1:]
        lengths = np.diff(self.offsets)
        n_prefixes = np.searchsorted(PREFIX_LENGTHS, lengths, side="right")
        span_lengths = PREFIX_LENGTHS[concat_ranges(0, n_prefixes)]
        prefix_hashes = self.spans(np.repeat(starts, n_prefixes), span_lengths)
        suffix_hashes = self.spans(
            np.repeat(ends, n_prefixes) - span_lengths, span_lengths
        )
        sampled = lengths >= SPAN
        return pc.binary_join_element_wise(
            pa.array(lengths).cast(pa.string()),
            _to_hex_strings(
                self.spans(starts, lengths).astype(">u8"), np.ones_like(lengths)
            ),
            _to_hex_strings(prefix_hashes.astype(">u4"), n_prefixes),
            _to_hex_strings(suffix_hashes.astype(">u4"), n_prefixes),
            _to_hex_strings(
                (self._least_spans()[sampled] // BINS).astype(">u2"), sampled * BINS
            ),
            ":",
        )

    def _least_spans(self) -> np.ndarray:
        """Return the minimum span hash per text and bin. Empty bins have all bits set."""
        min_hashes = np.full(
            (len(self.offsets) - 1) * BINS, np.iinfo(np.uint64).max, np.uint64
        )
        for chunk_start in range(0, self.offsets[-1], _SPANS_AT_ONCE):
            edges = np.clip(self.offsets, chunk_start, chunk_start + _SPANS_AT_ONCE)
            counts = np.maximum(
                np.minimum(edges[1:], self.offsets[1:] - SPAN + 1) - edges[:-1], 0
            )
            hashes = self.spans(concat_ranges(edges[:-1], counts), SPAN)
            bin_offsets = np.repeat(np.arange(0, len(min_hashes), BINS), counts)
            np.minimum.at(
                min_hashes, bin_offsets + (hashes % BINS).view(np.int64), hashes
            )
        return min_hashes.reshape(-1, BINS)


class Powers:
    """Cached modular powers of the hash bases and their inverses, grown on demand."""

    def __init__(self) -> None:
        self._table = np.ones((2, len(_MODULI), 1), np.uint32)

    def up_to(self, exponent: int) -> np.ndarray:
        """Return the power and inverse power tables, covering at least 0 through ``exponent``."""
        while (size := self._table.shape[-1]) <= exponent:
            pairs = list(zip(_BASES, _MODULI.ravel().tolist()))
            factors = [
                [[pow(base, exp, prime)] for base, prime in pairs]
                for exp in (size, -size)
            ]
            next_powers = self._table * np.array(factors, np.uint64) % _MODULI
            self._table = np.concatenate(
                [self._table, next_powers], axis=-1, dtype=np.uint32
            )
        return self._table


def fingerprint(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``n_chars`` (in code points) and ``fingerprint``.

    Identical texts have identical fingerprints. The hashes are not cryptographically secure. Null
    text is treated as empty. Duplicate rows and null ids are processed normally, extra columns are
    ignored, and empty input produces empty output.
    """
    powers = Powers()

    def fingerprint_batch(texts: pa.StringArray) -> list:
        hashes = PrefixHashes(texts, powers)
        return [np.diff(hashes.offsets), hashes.fingerprints()]

    return map_texts(docs, fingerprint_batch, "n_chars bigint, fingerprint string")


def likeness(one: Column, other: Column) -> Column:
    """Estimate similarity from two fingerprints, as the shared fraction of the longer text.

    Only identical texts, including empty ones, score 1. Otherwise, a binary search finds the common
    prefix and suffix lengths, each rounded down by less than 20% to a value in ``PREFIX_LENGTHS``.
    If the sampled spans indicate more overlap, as when texts differ at both ends, that estimate is
    used instead; its standard error is about 0.07. Returns null if either fingerprint is null.
    """

    def compute_similarity(sides: Column) -> Column:
        lengths, _, prefixes, suffixes, samples = (
            [sides[0][n], sides[1][n]] for n in range(5)
        )
        lengths = [length.cast("bigint") for length in lengths]
        shorter = F.least(*lengths)
        longer = F.greatest(*lengths)
        affix_overlap = _longest_matching_prefix(*prefixes) + _longest_matching_prefix(
            *suffixes
        )
        sampled_overlap = _estimate_dice_similarity(*samples) * (shorter + longer) / 2
        return (
            F.least(F.greatest(affix_overlap, sampled_overlap), shorter, longer - 1)
            / longer
        )

    parsed = F.array(F.split(one, ":"), F.split(other, ":"))
    return F.when(one == other, 1.0).when(one != other, let(parsed, compute_similarity))


def _longest_matching_prefix(one: Column, other: Column) -> Column:
    """Return the largest of ``PREFIX_LENGTHS`` at which two lists of 32-bit hashes match, or 0."""

    def advance_if_equal(acc: Column, step: Column) -> Column:
        left, right = (
            F.substring(side, (acc + step) * 8 - 7, 8) for side in (one, other)
        )
        return F.when((left != "") & (left == right), acc + step).otherwise(acc)

    steps = [1 << power for power in reversed(range(len(PREFIX_LENGTHS).bit_length()))]
    return F.get(
        F.lit([0, *PREFIX_LENGTHS.tolist()]),
        F.aggregate(F.lit(steps), F.lit(0), advance_if_equal),
    )


def _estimate_dice_similarity(one: Column, other: Column) -> Column:
    """Estimate the Dice coefficient of two texts' span sets from their MinHash samples."""
    bins = (F.regexp_extract_all(side, F.lit("...."), 0) for side in (one, other))
    bin_matches = F.zip_with(
        *bins, lambda a, b: F.when((a != _EMPTY_BIN) | (a != b), a == b)
    )
    n_equal = F.size(F.filter(bin_matches, lambda equal: equal))
    return (
        2
        * n_equal
        / F.greatest(n_equal + F.size(F.array_compact(bin_matches)), F.lit(1))
    )


def compare_versions(
    docs: DataFrame, versions: list[str], keep_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Fingerprint each row's ``text`` and compare it with each column in ``versions``.

    Returns ``doc_id``, the ``keep_cols``, ``n_chars``, ``fingerprint``, and a struct named after
    each version column. The struct holds that version's ``fingerprint``, its ``likeness`` to
    ``text``, and the exact, non-overlapping ``common_prefix`` and ``common_suffix`` lengths in code
    points. Edge cases are handled as in ``fingerprint``, for every version.
    """
    text_cols, powers = ["text", *versions], Powers()
    texts = docs.select(doc_id(), *keep_cols, *map(sanitize_text, text_cols))
    fields = "fingerprint: string, common_prefix: bigint, common_suffix: bigint"
    schema_ddl = ", ".join(
        [texts.drop(*text_cols).schema.toDDL(), "n_chars bigint, fingerprint string"]
        + [f"`{version}` struct<{fields}>" for version in versions]
    )
    schema = arrow_schema(schema_ddl)

    def compare_chunk(chunk: pa.RecordBatch) -> Iterator[pa.Array]:
        hashes = PrefixHashes(
            pa.concat_arrays([chunk[name] for name in text_cols]), powers
        )
        starts, ends = hashes.bounds(len(text_cols))
        fingerprints = hashes.fingerprints()
        lengths = ends - starts
        yield from (
            *chunk.drop_columns(text_cols).columns,
            lengths[0],
            fingerprints[: len(chunk)],
        )
        for version in range(1, len(text_cols)):
            shorter = np.minimum(lengths[0], lengths[version])
            prefix = hashes.extensions(starts[0], starts[version], shorter)
            suffix = hashes.extensions(
                ends[0], ends[version], shorter - prefix, backward=True
            )
            version_fingerprints = fingerprints.slice(version * len(chunk), len(chunk))
            yield pa.StructArray.from_arrays(
                [version_fingerprints, prefix, suffix], type=schema[-1].type
            )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_batch(batch, texts=text_cols):
                yield pa.record_batch(list(compare_chunk(chunk)), schema)

    def with_likeness(version: Column) -> Column:
        return version.withField(
            "likeness", likeness(F.col("fingerprint"), version["fingerprint"])
        )

    results = texts.mapInArrow(compare_batches, schema_ddl)
    return results.withColumns(
        {name: with_likeness(results[name]) for name in versions}
    )


def longest_common_extension(
    text: Column, start: Column, other: Column, other_start: Column
) -> Column:
    """Count the consecutive matching code points of two texts from the given 0-based offsets.

    Two spans are equal if and only if the result is at least their length. Returns 0 if either
    text is null, or if either offset is null or out of bounds.
    """
    powers = Powers()

    def compute_extensions(chunk: pa.RecordBatch) -> np.ndarray:
        hashes = PrefixHashes(pa.concat_arrays([chunk["text"], chunk["other"]]), powers)
        starts, ends = hashes.bounds(2)
        offsets = np.stack(
            [chunk[name].fill_null(-1) for name in ("start", "other_start")]
        )
        offsets = np.where(
            (offsets < 0) | (offsets > ends - starts), ends, starts + offsets
        )
        return hashes.extensions(*offsets, (ends - offsets).min(axis=0))

    @F.arrow_udf("bigint")
    def extension(pairs: pa.Array) -> pa.Array:
        chunks = slice_batch(
            pa.RecordBatch.from_struct_array(pairs), texts=("text", "other")
        )
        return pa.chunked_array(
            map(compute_extensions, chunks), pa.int64()
        ).combine_chunks()

    texts = sanitize_text(text).alias("text"), sanitize_text(other).alias("other")
    offsets = start.cast("bigint").alias("start"), other_start.cast("bigint").alias(
        "other_start"
    )
    return extension(F.struct(*texts, *offsets))


def _to_hex_strings(values: np.ndarray, counts: np.ndarray) -> pa.StringArray:
    """Hex-encode big-endian ``values``, with ``counts[i]`` values in the i-th string."""
    digits = np.frombuffer(values.tobytes().hex().encode(), np.uint8)
    return binary_array(digits, sizes_to_offsets(counts) * 2 * values.itemsize).cast(
        pa.string()
    )
