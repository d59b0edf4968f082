"""Texts inside a task: bounded slices of Arrow batches, their bytes and their words."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platemap.llm.arrays import sizes_to_offsets, concat_ranges, find_runs, span_hashes
from platemap.tasks import repartition_for_parallelism

# Texts are worked on in slices of about this size, which bounds NumPy's temporary arrays.
SLICE_BYTES = 1 << 20

# Which bytes belong to words: all but ASCII white space; or ASCII letters, digits and non-ASCII.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
ALPHANUMERIC = np.array([bytes([byte]).isalnum() or byte > 127 for byte in range(256)])

# The Latin-1, general and CJK punctuation, including their spaces.
_UNICODE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def sanitize_text(text: Column | str = "text") -> Column:
    """A text column as the operators read it: valid UTF-8, and empty instead of null."""
    if isinstance(text, str):
        return sanitize_text(F.col(text)).alias(text)
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def doc_id() -> Column:
    """The ``doc_id`` column as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def arrow_schema(columns: str) -> pa.Schema:
    """The Arrow schema for a DDL list of columns."""
    return to_arrow_schema(StructType.fromDDL(columns))


def map_texts(
    docs: DataFrame,
    describe: Callable[[pa.StringArray], Sequence],
    columns: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``doc_id`` and the ``columns`` that ``describe`` computes for each slice of the texts."""
    columns = f"doc_id bigint, {columns}"
    schema = arrow_schema(columns)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_batch(batch, slice_bytes):
                yield pa.record_batch([part["doc_id"], *describe(part["text"])], schema)

    return repartition_for_parallelism(
        docs.select(doc_id(), sanitize_text())
    ).mapInArrow(described, columns)


def slice_batch(
    batch: pa.RecordBatch, limit: int = SLICE_BYTES, texts: Sequence[str] = ("text",)
) -> Iterator[pa.RecordBatch]:
    """Consecutive rows whose ``texts`` exceed ``limit`` bytes by less than one row."""
    sizes = sum(pc.binary_length(batch[name]).to_numpy() for name in texts)
    for start, count in zip(*find_runs(sizes_to_offsets(sizes)[:-1] // limit)):
        yield batch.slice(start, count)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts`` end to end, and the offsets between which each one lies."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of ``byte_view``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Words:
    """The words of some texts, numbered through: text ``i`` has those from ``offsets[i]`` on."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> "Words":
        """The maximal runs of ``word_bytes`` in each text."""
        data, bounds = byte_view(texts)
        inside = word_bytes.take(data)
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = inside[1:] & inside[:-1]
        joined[bounds] = False
        starts = np.flatnonzero(inside & ~joined[:-1])
        ends = np.flatnonzero(inside & ~joined[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """How many words each text has."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, width: int) -> np.ndarray:
        """The words at which ``width`` consecutive words of one text start."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return span_hashes(self.data, self.starts, self.ends)

    def hashes_apart(self, gap: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``hashes`` with ``gap`` zeros around every text, and where each text then begins."""
        firsts = self.offsets[:-1] + gap * np.arange(1, len(self.offsets))
        tokens = np.zeros(len(self.starts) + gap * len(self.offsets), np.uint64)
        tokens[concat_ranges(firsts, self.counts)] = self.hashes
        return tokens, firsts

    def values(self) -> pa.BinaryArray:
        """The words themselves."""
        edges = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        return binary_array(self.data, edges)[::2]


def normalized_words(texts: pa.StringArray) -> Words:
    """The words of some texts without case and punctuation."""
    spaced = pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION, " ")
    return Words.of(pc.utf8_lower(spaced), ALPHANUMERIC)
