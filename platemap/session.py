"""Spark session setup and helpers that require direct JVM access through Py4J."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_CONF_LOCKS = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. All jobs also accept a custom session."""
    builder = SparkSession.builder.appName("platemap").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory on any Hadoop-compatible file system if the path does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(path):
        fs.mkdirs(path)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df`` in bytes without running a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_advisory_partition_bytes(spark: SparkSession) -> int:
    """Return the session's ``spark.sql.adaptive.advisoryPartitionSizeInBytes`` in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def override_conf(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value. A lock serializes overrides of the same key."""
    with _CONF_LOCKS.setdefault(key, threading.Lock()):
        original_value = spark.conf.get(key)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            spark.conf.set(key, original_value)


@contextmanager
def jdbc_transaction(
    spark: SparkSession, options: Mapping[str, object]
) -> Iterator[JavaObject]:
    """Yield a connection for Spark's JDBC ``options``. Commit on success; roll back on error."""
    jvm_sql = spark._jvm.org.apache.spark.sql
    string_options = {k: str(v) for k, v in options.items()}
    jdbc_options = jvm_sql.execution.datasources.jdbc.JDBCOptions(
        spark._jvm.PythonUtils.toScalaMap(string_options)
    )
    connection = (
        jvm_sql.jdbc.JdbcDialects.get(jdbc_options.url())
        .createConnectionFactory(jdbc_options)
        .apply(-1)
    )
    try:
        connection.setAutoCommit(False)
        yield connection
        connection.commit()
    finally:
        connection.rollback()
        connection.close()
