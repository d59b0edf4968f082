"""Block-based corpus storage for operators that make multiple passes over the texts.

Texts are written once to the shared directory, bucketed by block, and never shuffled. Data that
must be combined across documents is shuffled as *packets*: rows that each hold all the fixed-size
records from one sender to one receiver.
"""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from platemap.checkpoints import new_checkpoint_path
from platemap.llm.arrays import sizes_to_offsets, concat_ranges, find_runs
from platemap.llm.texts import (
    arrow_schema,
    binary_array,
    byte_view,
    doc_id,
    sanitize_text,
)
from platemap.tasks import parallelism

# A task holds in memory one block of text, or one bucket of records derived from that much text.
BLOCK_BYTES = 8 << 20

# A row id packs the input partition id and the row's text offset within that partition, in units
# of 1/16,384 of a block. Dropping the low 14 bits gives the block id.
_ROW_BITS, _PARTITION_SHIFT = 14, 36

# Packets are exchanged all-to-all, so a shuffle has tasks x tasks shuffle blocks. To limit that,
# once there are _TASKS_PER_CORE tasks per core, each task processes up to _BLOCKS_PER_TASK corpus
# blocks sequentially before more tasks are added.
_TASKS_PER_CORE, _BLOCKS_PER_TASK = 8, 8

# Spark's default maximum number of buckets in a bucketed table.
_MAX_TASKS = 100_000

PACKET_SCHEMA = "receiver bigint, sender bigint, records binary"

# Counts are encoded as base-32 digits, one per byte: value in the low 5 bits, position above.
_KEY_COUNT_DTYPE = np.dtype([("key", "<u4"), ("digit", "u1")])
_KEY_FREQUENCY_DTYPE = np.dtype([("key", "<u4"), ("octave", "u1")])

LogFrequencyLookup = Callable[[np.ndarray], np.ndarray]


def stored(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as compressed Parquet in the shared directory and read it back."""
    path = new_checkpoint_path(rows.sparkSession, "rows")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class Corpus:
    """A corpus whose ``rows`` have ``block``, a unique ``row`` id, ``doc_id`` and ``text``.

    A block is a range of consecutive rows, so skewed column values cannot inflate it: it exceeds
    ``BLOCK_BYTES`` by less than the size of its last text.
    """

    rows: DataFrame
    buckets: int

    @classmethod
    def of(cls, docs: DataFrame, keep_columns: bool = False) -> "Corpus":
        """Store ``docs`` as a corpus. ``keep_columns`` retains all columns for ``documents``."""
        if not keep_columns:
            return cls.store(docs.select(doc_id(), sanitize_text()))
        corpus = cls.store(
            docs.select(F.struct("*").alias("document")), "document.text"
        )
        rows = corpus.rows.select("*", "document.doc_id", "document.text")
        return replace(
            corpus,
            rows=rows.select("block", "row", doc_id(), sanitize_text(), "document"),
        )

    @classmethod
    def store(cls, texts: DataFrame, text_col: str = "text") -> "Corpus":
        """Assign row ids and store the rows as is. ``text_col`` may be string or binary."""
        spark = texts.sparkSession
        df = texts.withColumn(
            "row", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint")
        )
        n_bytes = df.agg(F.sum("row")).first()[0] or 0
        n_blocks = max(parallelism(spark), n_bytes // BLOCK_BYTES + 1)
        block_bytes = n_bytes // n_blocks + 1

        def assign_row_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            next_id = TaskContext.get().partitionId() << _PARTITION_SHIFT
            for batch in batches:
                ids = next_id + sizes_to_offsets(
                    (batch["row"].to_numpy() << _ROW_BITS) // block_bytes + 1
                )
                yield batch.drop_columns("row").append_column("row", pa.array(ids[:-1]))
                next_id = ids[-1]

        table = f"corpus_{uuid.uuid4().hex}"
        (
            df.mapInArrow(assign_row_ids, df.schema)
            .select("*", _block_id_column())
            .write.bucketBy(_task_count(spark, n_blocks), "block")
            .saveAsTable(
                table,
                "parquet",
                path=new_checkpoint_path(spark, "corpus"),
                compression="zstd",
            )
        )
        # Bucketing requires a catalog table. The DataFrame and its files survive the DROP TABLE.
        rows = spark.table(table)
        spark.sql(f"DROP TABLE {table}")
        return cls(rows, n_blocks)

    def documents(self) -> DataFrame:
        """Return the remaining rows in their original form. Requires ``keep_columns`` in ``of``."""
        return self.rows.select("document.*")

    def without(self, excluded_df: DataFrame) -> "Corpus":
        """Return this corpus without the ``row`` ids in ``excluded_df``."""
        excluded_by_block = stored(
            excluded_df.groupBy(_block_id_column()).agg(
                F.collect_set("row").alias("unwanted")
            )
        )
        joined_df = self.rows.join(
            excluded_by_block.hint("shuffle_hash"), "block", "left"
        )
        filtered_df = joined_df.filter(
            "unwanted IS NULL OR NOT array_contains(unwanted, row)"
        )
        return replace(self, rows=filtered_df.drop("unwanted"))

    def visit(
        self, func: Callable[[pa.RecordBatch], list], schema_ddl: str
    ) -> DataFrame:
        """Apply ``func`` to each block, sorted by row id. The output must match ``schema_ddl``."""
        schema = arrow_schema(schema_ddl)
        return self._blocks().applyInArrow(
            lambda block: pa.table(func(_to_sorted_batch(block)), schema=schema),
            schema_ddl,
        )

    def revisit(
        self,
        packets: DataFrame,
        func: Callable[[pa.RecordBatch, pa.Table], list],
        schema_ddl: str,
    ) -> DataFrame:
        """Like ``visit``, but also pass ``func`` the packets whose ``receiver`` is that block."""
        schema = arrow_schema(schema_ddl)
        cogrouped = self._blocks().cogroup(packets.groupBy("receiver"))
        return cogrouped.applyInArrow(
            lambda block, group: pa.table(
                func(_to_sorted_batch(block), group), schema=schema
            ),
            schema_ddl,
        )

    def answer(
        self,
        packets: DataFrame,
        func: Callable[[pa.Table], list],
        schema_ddl: str = PACKET_SCHEMA,
    ) -> DataFrame:
        """Group ``packets`` by receiving bucket and apply ``func`` to one bucket at a time."""
        schema = arrow_schema(schema_ddl)
        keyed_df = packets.withColumn("receiver", F.col("receiver").cast("int"))
        partitioned_df = keyed_df.repartitionById(
            _task_count(packets.sparkSession, self.buckets), "receiver"
        )
        return partitioned_df.groupBy("receiver").applyInArrow(
            lambda group: pa.table(func(group), schema=schema), schema_ddl
        )

    def visit_counted(
        self,
        extract_keys: Callable[[pa.RecordBatch], np.ndarray],
        func: Callable[[pa.RecordBatch, LogFrequencyLookup], list],
        schema_ddl: str,
    ) -> DataFrame:
        """Count the 64-bit hashes from ``extract_keys`` globally, then apply ``func`` per block.

        ``func`` also receives a lookup from its block's keys to their log frequency,
        ``ceil(log2(count))``. A log frequency of 0 guarantees that a key is unique. Keys are
        identified by their bucket plus 32 more bits, so about one in a few thousand collides with
        another; its log frequency is then overestimated, consistently across all blocks.
        """
        buckets = self.buckets

        def to_slots(keys: np.ndarray) -> np.ndarray:
            return (hash_bucket(keys, buckets) << 32) | (keys & 0xFFFFFFFF).view(
                np.int64
            )

        def count_keys(block: pa.RecordBatch) -> list:
            slots, counts = np.unique(to_slots(extract_keys(block)), return_counts=True)
            n_digits = (np.frexp(counts)[1] + 4) // 5
            slots = np.repeat(slots, n_digits)
            positions = concat_ranges(0, n_digits)
            digits = (
                positions << 5 | (np.repeat(counts, n_digits) >> 5 * positions) & 31
            )
            return pack_records(
                get_block_id(block), slots >> 32, _KEY_COUNT_DTYPE, slots, digits
            )

        def merge_counts(packets: pa.Table) -> list:
            senders, partial_counts = unpack_records(packets, _KEY_COUNT_DTYPE)
            key_indices = (
                pa.array(partial_counts["key"]).dictionary_encode().indices.to_numpy()
            )
            weights = (partial_counts["digit"] & 31) * 32.0 ** (
                partial_counts["digit"] >> 5
            )
            counts = np.bincount(key_indices, weights)[key_indices]
            repeated = counts > 1
            fields = partial_counts["key"][repeated], np.ceil(np.log2(counts[repeated]))
            return pack_records(
                packets["receiver"][0].as_py(),
                senders[repeated],
                _KEY_FREQUENCY_DTYPE,
                *fields,
            )

        def process_block(block: pa.RecordBatch, packets: pa.Table) -> list:
            senders, frequencies = unpack_records(packets, _KEY_FREQUENCY_DTYPE)

            def get_log_frequencies(keys: np.ndarray) -> np.ndarray:
                indices = pc.index_in(
                    to_slots(keys), pa.array(senders << 32 | frequencies["key"])
                )
                return (
                    pa.array(frequencies["octave"])
                    .take(indices)
                    .fill_null(0)
                    .to_numpy()
                )

            return func(block, get_log_frequencies)

        return self.revisit(
            self.answer(self.visit(count_keys, PACKET_SCHEMA), merge_counts),
            process_block,
            schema_ddl,
        )

    def _blocks(self) -> GroupedData:
        # Re-alias the columns so multiple passes in one plan don't trigger an ambiguous self-join.
        names = ("block", "row", "doc_id", "text")
        return self.rows.select(*(F.col(name).alias(name) for name in names)).groupBy(
            "block"
        )


def get_block_id(block: pa.RecordBatch) -> int:
    """Return the block's id, which is the ``receiver`` of packets sent to it."""
    return block["block"][0].as_py()


def hash_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Map each 64-bit hash to a bucket in ``[0, buckets)`` using its upper 32 bits."""
    return ((hashes >> 32) * buckets >> 32).view(np.int64)


def pack_records(
    sender: int, receivers: np.ndarray, dtype: np.dtype, *fields: np.ndarray
) -> list:
    """Pack records into ``PACKET_SCHEMA`` columns, one row per receiver, preserving their order."""
    order = np.argsort(receivers, kind="stable")
    records = np.empty(len(order), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values[order]
    starts, _ = find_runs(receivers[order])
    offsets = np.append(starts, len(order)) * dtype.itemsize
    payloads = binary_array(records.view(np.uint8), offsets)
    return [receivers[order[starts]], np.full(len(starts), sender), payloads]


def unpack_records(packets: pa.Table, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack packets into parallel arrays of senders and records."""
    data, offsets = byte_view(packets["records"].combine_chunks())
    senders = np.repeat(
        packets["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
    )
    return senders, data.view(dtype)


def _task_count(spark: SparkSession, n_blocks: int) -> int:
    target_tasks = max(
        _TASKS_PER_CORE * parallelism(spark), n_blocks // _BLOCKS_PER_TASK
    )
    return min(n_blocks, target_tasks, _MAX_TASKS)


def _block_id_column() -> Column:
    return F.shiftright("row", _ROW_BITS).alias("block")


def _to_sorted_batch(block: pa.Table) -> pa.RecordBatch:
    return block.sort_by("row").combine_chunks().to_batches()[0]
