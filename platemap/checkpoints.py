"""Checkpoint intermediate results to shared storage so they survive executor loss."""

import atexit
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from platemap.session import get_broadcast_threshold


def shared_root(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is
    removed on exit.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if not checkpoint_dir:
            temp_dir = tempfile.TemporaryDirectory(
                prefix="platemap-", ignore_cleanup_errors=True
            )
            atexit.register(temp_dir.cleanup)
            checkpoint_dir = temp_dir.name
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def new_checkpoint_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, truncating the lineage."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize``, but also return the row count, observed in the same pass."""
    return _materialize_with_metric(rows, "count(*)")


def materialize_for_join(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Like ``materialize``, but add a broadcast hint if the measured size fits the threshold.

    Also returns whether it fits. Spark's own size estimate ignores filters and exploded rows.
    """
    checkpointed_df, size_bytes = materialize_with_size(rows)
    return checkpointed_df, size_bytes <= get_broadcast_threshold(rows.sparkSession)


def materialize_with_size(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like ``materialize_for_join``, but return the size in bytes (0 only for empty input)."""
    row_bytes = " + ".join(
        _estimate_size_bytes(field.name, field.dataType) for field in rows.schema
    )
    checkpointed_df, size_bytes = _materialize_with_metric(
        rows, f"coalesce(sum({row_bytes}), 0)"
    )
    can_broadcast = size_bytes <= get_broadcast_threshold(rows.sparkSession)
    return checkpointed_df.hint("broadcast" if can_broadcast else "merge"), size_bytes


def _materialize_with_metric(rows: DataFrame, agg_expr: str) -> tuple[DataFrame, int]:
    observation = Observation()
    checkpointed_df = materialize(
        rows.observe(observation, F.expr(f"{agg_expr} AS value"))
    )
    return checkpointed_df, observation.get["value"]


def _estimate_size_bytes(expr: str, data_type: DataType) -> str:
    """Build SQL to estimate a value's size. Assumes array elements are as large as the first."""
    match data_type:
        case StringType() | BinaryType():
            return f"8L + coalesce(octet_length({expr}), 0)"
        case StructType(fields=fields):
            field_sizes = (
                _estimate_size_bytes(f"{expr}.{field.name}", field.dataType)
                for field in fields
            )
            return " + ".join(["16L", *field_sizes])
        case ArrayType(elementType=element_type):
            return f"24L + coalesce(size({expr}), 0) * ({_estimate_size_bytes(f'get({expr}, 0)', element_type)})"
    return "8L"
