"""Storage layer: external Parquet tables and views in the session catalog.

Files are never overwritten or deleted. Each change is staged in a new directory and then committed
atomically with a single catalog statement. Readers therefore see either the old or the new version
of a table, even if a job fails partway through.
"""

import re
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from platemap.checkpoints import new_checkpoint_path
from platemap.functions.sql import array, exprs, identifier, string
from platemap.schemas import Columns, to_ddl
from platemap.session import (
    get_advisory_partition_bytes,
    estimate_size_bytes,
    make_folder,
    override_conf,
)
from platemap.tasks import run_concurrently, parallelism

ROWS_PER_FILE = 5_000_000
SMALL_FILE_BYTES = 8 << 20
COMPRESSION = "zstd"

# Change sets are compacted above this count, and into the buckets if they exceed this row ratio.
MAX_CHANGE_SETS = 16
_COMPACTION_THRESHOLD_RATIO = 0.2

_MIN_BUCKETS, _MAX_BUCKETS = 4, 4096
_MIN_BUCKET_BYTES = 8 << 20
_USUAL_BUCKET_BYTES = 512 << 20
_WRITERS_PER_BUCKET = 4

# Write tasks are sized by Spark's advisory partition size, which defaults to this value. A lower
# setting produces smaller files, so the small-file compaction threshold must scale down with it.
_DEFAULT_WRITER_BYTES = 64 << 20

# Let a task that copies existing rows keep this many files open to avoid sorting by bucket.
_CONCURRENT_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters", 32

# The last six digits of a partition's slot number identify its bucket or mark it as a change set.
_SLOTS_PER_VERSION = 1_000_000
_CHANGE_SET_OFFSET = _SLOTS_PER_VERSION - 1


class SchemaMismatchError(ValueError):
    """Raised when a table already exists with a different schema. The table is left unchanged."""


def estimate_bucket_count(df: DataFrame) -> int:
    """Estimate the bucket count for a table about the size of the scan ``df``."""
    size_bytes = estimate_size_bytes(df)
    parallel_buckets = min(
        size_bytes // _MIN_BUCKET_BYTES, parallelism(df.sparkSession)
    )
    return min(
        max(size_bytes // _USUAL_BUCKET_BYTES, parallel_buckets, _MIN_BUCKETS),
        _MAX_BUCKETS,
    )


class Warehouse:
    """A catalog schema, created at ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, schema: str, location: str | None = None):
        self.spark, self.schema = spark, schema
        location_clause = f"LOCATION {string(location)}" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(schema)} {location_clause}")
        description = dict(spark.sql(f"DESCRIBE SCHEMA {identifier(schema)}").collect())
        self.location = description["Location"]

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch schema in the shared checkpoint directory."""
        return cls(
            spark,
            f"platemap_{uuid.uuid4().hex}",
            new_checkpoint_path(spark, "warehouse"),
        )

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified form of ``name``."""
        return f"{identifier(self.schema)}.{identifier(name)}"

    def read(self, name: str) -> DataFrame:
        """Read the table or view ``name``."""
        return self.spark.table(self.qualified(name))

    def sql(self, query: str) -> DataFrame:
        """Run a query, resolving unqualified names in this schema as table functions require."""
        catalog = self.spark.catalog
        previous_database = catalog.currentDatabase()
        catalog.setCurrentDatabase(identifier(self.schema))
        try:
            return self.spark.sql(query)
        finally:
            catalog.setCurrentDatabase(previous_database)

    def new_version(self, name: str) -> str:
        """Return a unique directory path for the next version of a table."""
        return f"{self.location}/{name}/version-{uuid.uuid4().hex}"

    def has(self, name: str) -> bool:
        """Return whether the table or view ``name`` exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def register(
        self, name: str, columns: Columns, location: str, clauses: str = ""
    ) -> None:
        """Create an external table, or validate its schema if it already exists."""
        if self.has(name):
            self.require(name, columns)
            return
        make_folder(self.spark, location)
        self.spark.sql(
            f"CREATE TABLE {self.qualified(name)} ({to_ddl(columns)}) USING parquet"
            f" OPTIONS (compression {string(COMPRESSION)}) LOCATION {string(location)} {clauses}"
        )

    def require(self, name: str, columns: Columns) -> None:
        """Raise ``SchemaMismatchError`` unless the table has exactly ``columns``, in any order."""
        table = self.qualified(name)
        actual = dict(self.read(name).dtypes)
        if actual != dict(columns):
            raise SchemaMismatchError(
                f"{table} has ({to_ddl(actual)}), not ({to_ddl(columns)})"
            )

    def publish(self, tables: Mapping[str, DataFrame]) -> None:
        """Fully refresh the given tables. No table is switched until all writes have finished."""
        paths = {name: self.new_version(name) for name in tables}
        writes = (
            partial(df.write.parquet, paths[name], compression=COMPRESSION)
            for name, df in tables.items()
        )
        run_concurrently(self.spark, *writes)
        for name, path in paths.items():
            self.register(name, dict(tables[name].dtypes), path)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {string(path)}"
            )


class BatchLog:
    """A table with one partition per micro-batch, which makes batch replays idempotent."""

    def __init__(self, warehouse: Warehouse, name: str, columns: Columns):
        self.warehouse = warehouse
        self.name = name
        self.columns = columns
        location = warehouse.new_version(name)
        warehouse.register(
            name, {**columns, "part": "int"}, location, "PARTITIONED BY (part)"
        )

    def write(self, batch_id: int, df: DataFrame) -> None:
        """Create or replace the partition for ``batch_id`` with the rows of ``df``."""
        path = self.warehouse.new_version(self.name)
        writer = df.select(*self.columns).write.option(
            "maxRecordsPerFile", ROWS_PER_FILE
        )
        writer.parquet(path, compression=COMPRESSION)
        alter = f"ALTER TABLE {self.warehouse.qualified(self.name)}"
        partition = f"PARTITION (part = {batch_id})"
        location = f"LOCATION {string(path)}"
        self.warehouse.spark.sql(f"{alter} ADD IF NOT EXISTS {partition} {location}")
        self.warehouse.spark.sql(f"{alter} {partition} SET {location}")

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._where(_in_predicate("part", batch_ids))

    def before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``."""
        return self._where(f"part < {batch_id}")

    def _where(self, condition: str) -> DataFrame:
        return self.warehouse.read(self.name).filter(condition).select(*self.columns)


@dataclass(frozen=True)
class StagedChange:
    """Replacement data for some buckets of a table, written but not yet committed."""

    table: "BucketedTable"
    folder: str
    parts: tuple[int, ...]

    def commit(self) -> None:
        """Commit all staged buckets atomically. A bucket with no staged rows becomes empty."""
        if self.parts:
            self.table.switch(self.folder, self.parts)


class BucketedTable:
    """A merge-on-read table with a unique ``key``, whose write cost scales with the change size.

    ``name`` is a view over the active partitions of the table ``<name>_parts``. These are either
    buckets, hashed on ``bucket_by`` and replaced in full, or *change sets* appended by merges. The
    view applies the change sets on top of the buckets until they are compacted.

    ``buckets`` applies only to a new table. An existing table keeps its original bucket count.
    """

    # Partition directories are named ``slot=<number>`` or ``part=<number>``.
    _SLOT_OF_FILE = "bigint(regexp_extract(path, '=([0-9]+)/[^/]+$'))"

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        columns: Columns,
        key: Sequence[str],
        bucket_by: str,
        buckets: int,
    ):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name
        self.columns = columns
        self.key = list(key)
        self.buckets = self._open(buckets)
        self.bucket = f"int(pmod(xxhash64({bucket_by}), {self.buckets}))"

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the current rows of the table, optionally restricted to ``buckets``."""
        condition = "true" if buckets is None else _in_predicate(self.bucket, buckets)
        return self.spark.sql(self._query(self._slots(buckets), condition))

    def probe(self) -> None:
        """Read one row so that a job fails fast if the table is unreadable."""
        self.read().limit(1).collect()

    def buckets_of(self, *dfs: DataFrame) -> list[int]:
        """Collect the distinct bucket ids of the rows, a list bounded by the bucket count."""
        buckets_df = reduce(DataFrame.union, (df.selectExpr(self.bucket) for df in dfs))
        return sorted(
            buckets_df.toDF("part").selectExpr("collect_set(part)").first()[0]
        )

    def append(self, df: DataFrame) -> None:
        """Append rows with new keys, matching columns by name."""
        bucket_slots, change_slots = _split_slots(self._slots())
        if change_slots:
            self.merge(df)
            return
        slot_expr = f"{array(sorted(bucket_slots, key=_slot_offset))}[part]"
        insert_df = self._bucketed(df).selectExpr(*self.columns, "false", slot_expr)
        insert_df.write.insertInto(self._storage)

    def stage(
        self, df: DataFrame, buckets: Sequence[int], rows_per_file: int = ROWS_PER_FILE
    ) -> StagedChange:
        """Write ``df`` as the replacement for ``buckets`` without committing it."""
        self._fold()
        return StagedChange(
            self, self._write(self._bucketed(df), rows_per_file), tuple(buckets)
        )

    def restage(
        self,
        retained_df: DataFrame,
        buckets: Sequence[int],
        new_df: DataFrame | None = None,
    ) -> StagedChange:
        """Stage ``retained_df``, read from ``buckets``, shuffling only ``new_df`` if possible."""
        df = retained_df.selectExpr(*self.columns, f"{self.bucket} AS part")
        if _split_slots(self._slots())[1]:
            # After applying change sets, the rows may no longer be partitioned by bucket.
            df = self._bucketed(retained_df)
        if new_df is not None:
            df = df.union(self._bucketed(new_df))
        self._fold()
        with override_conf(df.sparkSession, *_CONCURRENT_WRITERS_CONF):
            return StagedChange(self, self._write(df), tuple(buckets))

    def count_stored(self) -> int:
        """Count the physical rows in the table's files, including superseded rows."""
        return self._stored(self._slots()).count()

    def merge(self, updates_df: DataFrame, stale_df: DataFrame | None = None) -> None:
        """Upsert ``updates_df`` by key and delete keys that appear only in ``stale_df``.

        Only these rows and keys are written. Existing rows are not read unless compaction is due.
        """
        changes_df = updates_df.selectExpr(*self.columns, "false AS deleted")
        if stale_df is not None:
            tombstones_df = stale_df.selectExpr(*self.key, "true AS deleted")
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        self._add_change_set(changes_df)
        change_slots = _split_slots(self._slots())[1]
        if len(change_slots) > MAX_CHANGE_SETS:
            pending, total = (
                self._stored(slots).count() for slots in (change_slots, self._slots())
            )
            if pending > _COMPACTION_THRESHOLD_RATIO * total:
                self._fold()
            else:
                self._add_change_set(
                    self.spark.sql(self._latest(change_slots)), change_slots
                )

    def files(self) -> DataFrame:
        """List ``part``, ``file_path`` and ``file_size`` for each data file without opening it."""
        part_expr = f"int({self._SLOT_OF_FILE} % {_SLOTS_PER_VERSION}) AS part"
        files_df = _list_input_files(self._stored(self._slots()))
        return files_df.selectExpr(
            part_expr, "_metadata.file_path", "_metadata.file_size"
        )

    def compact(self) -> None:
        """Compact the change sets into the buckets and rewrite buckets with many small files."""
        self._fold()
        threshold = SMALL_FILE_BYTES * min(
            get_advisory_partition_bytes(self.spark) / _DEFAULT_WRITER_BYTES, 1
        )
        fragmented_df = (
            self.files()
            .groupBy("part")
            .agg(*exprs("count(*) AS n_files", "avg(file_size) AS mean_size"))
            .filter(f"n_files > {_WRITERS_PER_BUCKET} AND mean_size < {threshold}")
        )
        buckets = sorted(row.part for row in fragmented_df.collect())
        if buckets:
            self.stage(self.read(buckets), buckets).commit()

    def switch(
        self, path: str, parts: Sequence[int], retired_slots: Sequence[int] = ()
    ) -> None:
        """Register the partitions ``parts`` under ``path`` and redefine the view to use them."""
        slots = self._slots()
        replaced_buckets = set(parts) - {_CHANGE_SET_OFFSET}
        version = max(time.time_ns() // 10**6, max(slots) // _SLOTS_PER_VERSION + 1)
        new_slots = [version * _SLOTS_PER_VERSION + part for part in parts]
        partition_specs = " ".join(
            f"PARTITION (slot = {slot}) LOCATION {string(f'{path}/part={_slot_offset(slot)}')}"
            for slot in new_slots
        )
        if new_slots:
            self.spark.sql(f"ALTER TABLE {self._storage} ADD {partition_specs}")
        retained_slots = [
            slot
            for slot in slots
            if slot not in retired_slots and _slot_offset(slot) not in replaced_buckets
        ]
        view = self.warehouse.qualified(self.name)
        self.spark.sql(
            f"ALTER VIEW {view} AS {self._query(retained_slots + new_slots)}"
        )

    @property
    def _storage(self) -> str:
        return self.warehouse.qualified(f"{self.name}_parts")

    def _open(self, buckets: int) -> int:
        """Create the backing table and view if needed, and return the table's bucket count."""
        if self.warehouse.has(self.name):
            self.warehouse.require(self.name, self.columns)
        self.warehouse.register(
            f"{self.name}_parts",
            {**self.columns, "deleted": "boolean", "slot": "bigint"},
            self.warehouse.new_version(self.name),
            f"PARTITIONED BY (slot) TBLPROPERTIES (buckets = {buckets})",
        )
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self._storage}").collect()
        )
        buckets = int(properties["buckets"])
        view = self.warehouse.qualified(self.name)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {view} AS {self._query(range(buckets))}"
        )
        return buckets

    def _slots(self, buckets: Sequence[int] | None = None) -> list[int]:
        """Parse active slots from the view: all change sets, plus ``buckets`` (default: all)."""
        view_ddl = self.spark.sql(
            f"SHOW CREATE TABLE {self.warehouse.qualified(self.name)}"
        ).first()[0]
        slots = sorted({int(slot) for slot in re.findall(r"\b(\d+)L\b", view_ddl)})
        offsets = {
            _CHANGE_SET_OFFSET,
            *(range(self.buckets) if buckets is None else buckets),
        }
        return [slot for slot in slots if _slot_offset(slot) in offsets]

    def _stored(self, slots: Sequence[int]) -> DataFrame:
        return self.spark.table(self._storage).filter(_in_predicate("slot", slots))

    def _query(self, slots: Iterable[int], change_filter: str = "true") -> str:
        bucket_slots, change_slots = _split_slots(slots)
        columns = ", ".join(self.columns)
        base_query = f"SELECT {columns} FROM {self._storage} WHERE {_in_predicate('slot', bucket_slots)}"
        if not change_slots:
            return base_query
        join_condition = " AND ".join(
            f"stored.{name} <=> changed.{name}" for name in self.key
        )
        return f"""
            SELECT * FROM ({base_query}) AS stored ANTI JOIN {self._storage} AS changed
                ON {_in_predicate("slot", change_slots)} AND {join_condition}
            UNION ALL
            SELECT {columns} FROM ({self._latest(change_slots)})
            WHERE NOT deleted AND {change_filter}"""

    def _latest(self, change_slots: Sequence[int]) -> str:
        """Build a query for the latest change per key across the given change sets."""
        rank_expr = f"row_number() OVER (PARTITION BY {', '.join(self.key)} ORDER BY slot DESC, deleted)"
        ranked_query = f"SELECT *, {rank_expr} AS age FROM {self._storage} WHERE {_in_predicate('slot', change_slots)}"
        return f"SELECT * EXCEPT (slot, age) FROM ({ranked_query}) WHERE age = 1"

    def _add_change_set(
        self, changes_df: DataFrame, retired_slots: Sequence[int] = ()
    ) -> None:
        tagged_df = changes_df.hint("rebalance", *self.key).selectExpr(
            "*", f"{_CHANGE_SET_OFFSET} AS part"
        )
        self.switch(self._write(tagged_df), [_CHANGE_SET_OFFSET], retired_slots)

    def _fold(self) -> None:
        """Rewrite the buckets affected by the change sets, and retire the change sets."""
        bucket_slots, change_slots = _split_slots(self._slots())
        if change_slots:
            changes_df = self._stored(change_slots)
            base_df = self._stored(bucket_slots)
            join_condition = [
                base_df[name].eqNullSafe(changes_df[name]) for name in self.key
            ]
            superseded_df = base_df.join(changes_df, join_condition, "semi")
            buckets = self.buckets_of(changes_df.filter("NOT deleted"), superseded_df)
            self.switch(
                self._write(self._bucketed(self.read(buckets))), buckets, change_slots
            )

    def _write(self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> str:
        path = self.warehouse.new_version(self.name)
        writer = df.write.option("maxRecordsPerFile", rows_per_file).partitionBy("part")
        writer.parquet(path, compression=COMPRESSION)
        return path

    def _bucketed(self, df: DataFrame) -> DataFrame:
        # Rebalancing coalesces small buckets into few files and splits skewed ones across tasks.
        salt_expr = (
            f"pmod(hash({', '.join(self.columns)}), {_WRITERS_PER_BUCKET}) AS writer"
        )
        salted_df = df.selectExpr(*self.columns, f"{self.bucket} AS part", salt_expr)
        return salted_df.hint("rebalance", "part", "writer").drop("writer")


class PlainTable(BucketedTable):
    """An adapter that treats a regular table created elsewhere as a single bucket.

    Every change except an append rewrites all rows to a new directory and updates the table
    location, which requires an unpartitioned Parquet table. Old files are left in place.
    """

    _SLOT_OF_FILE = "0L"

    def __init__(
        self, warehouse: Warehouse, name: str, columns: Columns, key: Sequence[str]
    ):
        super().__init__(warehouse, name, columns, key, bucket_by="0", buckets=1)

    @staticmethod
    def exists(warehouse: Warehouse, name: str) -> bool:
        """Return whether ``name`` exists and is not a ``BucketedTable``."""
        return warehouse.has(name) and not warehouse.has(f"{name}_parts")

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame:
        return self._stored(self._slots(buckets)).select(*self.columns)

    def append(self, df: DataFrame) -> None:
        aligned_df = df.select(*self.warehouse.read(self.name).columns)
        aligned_df.write.insertInto(self.warehouse.qualified(self.name))

    def merge(self, updates_df: DataFrame, stale_df: DataFrame | None = None) -> None:
        keys_df = updates_df.select(*self.key).union(
            (stale_df or updates_df).select(*self.key)
        )
        retained_df = self.read().join(keys_df, self.key, "anti")
        self.stage(
            retained_df.unionByName(updates_df.select(*self.columns)), [0]
        ).commit()

    def switch(
        self, path: str, parts: Sequence[int], retired_slots: Sequence[int] = ()
    ) -> None:
        table = self.warehouse.qualified(self.name)
        location = f"{path}/part=0"
        metadata = {
            row[0]: row[1]
            for row in self.spark.sql(f"DESCRIBE EXTENDED {table}").collect()
        }
        partitioned_or_bucketed = metadata.keys() & {
            "# Partition Information",
            "Num Buckets",
        }
        if partitioned_or_bucketed or metadata.get("Provider", "").lower() != "parquet":
            raise ValueError(
                f"{table} is not a plain Parquet table, so it can only be appended to"
            )
        make_folder(self.spark, location)
        self.spark.sql(f"ALTER TABLE {table} SET LOCATION {string(location)}")

    def _open(self, buckets: int) -> int:
        self.warehouse.require(self.name, self.columns)
        return buckets

    def _bucketed(self, df: DataFrame) -> DataFrame:
        # A single bucket needs no shuffle once the table is large enough for one file per core.
        num_files = estimate_size_bytes(self.warehouse.read(self.name)) // (
            2 * SMALL_FILE_BYTES
        )
        if not parallelism(self.spark) <= num_files < 1 << 31:
            return super()._bucketed(df)
        return df.selectExpr(*self.columns, "0 AS part").coalesce(num_files)

    def _write(self, df: DataFrame, rows_per_file: int = ROWS_PER_FILE) -> str:
        # Write directly to the only partition directory to avoid a sort on the partition column.
        path = self.warehouse.new_version(self.name)
        writer = df.drop("part").write.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{path}/part=0", compression=COMPRESSION)
        return path

    def _slots(self, buckets: Sequence[int] | None = None) -> list[int]:
        return [0] if buckets is None else list(buckets)

    def _stored(self, slots: Sequence[int]) -> DataFrame:
        df = self.warehouse.read(self.name).selectExpr("*", "0L AS slot")
        return df.filter(_in_predicate("slot", slots))


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return a ``binaryFile`` row per input file of ``df`` by listing the parent directories."""
    directories = {unquote(file.rpartition("/")[0]) for file in df.inputFiles()}
    escaped_paths = [
        re.sub(r"([][{}*?\\])", r"\\\1", directory) for directory in directories
    ]
    return df.sparkSession.read.format("binaryFile").load(escaped_paths)


def _in_predicate(expr: str, values: Iterable[int] | None) -> str:
    """Build the SQL predicate ``expr IN (values)``. None matches all rows."""
    if values is None:
        return "true"
    literals = ", ".join(f"{value}L" for value in values)
    return f"{expr} IN ({literals})" if literals else "false"


def _slot_offset(slot: int) -> int:
    return slot % _SLOTS_PER_VERSION


def _split_slots(slots: Iterable[int]) -> tuple[list[int], list[int]]:
    """Split ``slots`` into bucket slots and change set slots."""
    bucket_slots, change_slots = [], []
    for slot in slots:
        (
            change_slots if _slot_offset(slot) == _CHANGE_SET_OFFSET else bucket_slots
        ).append(slot)
    return bucket_slots, change_slots
