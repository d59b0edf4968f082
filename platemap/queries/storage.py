"""Table maintenance, data layout and export queries."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from platemap.checkpoints import new_checkpoint_path
from platemap.functions.businesses import NEEDS_POINT
from platemap.functions.sql import exprs
from platemap.plans import load, quality, upkeep
from platemap.queries.common import (
    read_establishments,
    flatten_point,
    create_working_copy,
)
from platemap.queries.ingest import feed_links
from platemap.sources import exports
from platemap.sources.inputs import read_input
from platemap.sources.warehouse import Warehouse, estimate_bucket_count

JDBC_URL_SETTING = "spark.platemap.jdbc.url"
JDBC_TABLE_SETTING = "spark.platemap.jdbc.table"

_SMALL_FILES_PER_BUCKET = 16
_BATCH_ROWS = 100_000


def ensure_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the table, rerun ``upkeep.ensure_table``, and profile its columns."""
    warehouse = create_working_copy(spark, data_dir).warehouse
    return quality.column_profile(upkeep.ensure_table(warehouse).read())


def append_new_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming businesses that are not already present and return the table."""
    table = create_working_copy(spark, data_dir)
    upkeep.append_new_records(table, read_input(spark, data_dir, "feed_records"))
    return flatten_point(table.read())


def replace_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each incoming feed's rows with its latest records and return the table."""
    table = create_working_copy(spark, data_dir)
    upkeep.replace_feed_rows(table, read_input(spark, data_dir, "feed_records"))
    return flatten_point(table.read())


def upsert_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest incoming records and return the table with each row's merge action."""
    table = create_working_copy(spark, data_dir)
    actions_df = upkeep.upsert_records(
        table, read_input(spark, data_dir, "feed_records")
    )
    merged_df = table.read().join(actions_df, "id", "left")
    return flatten_point(merged_df, "coalesce(action, 'kept') AS action")


def delete_unlisted_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the feeds that are no longer linked, and count each feed's rows before and after."""
    table = create_working_copy(spark, data_dir)
    upkeep.delete_unlisted_feeds(table, feed_links(spark, data_dir))
    before_df = read_establishments(spark, data_dir).selectExpr("url", "true AS before")
    return (
        before_df.union(table.read().selectExpr("url", "false AS before"))
        .groupBy("url")
        .agg(*exprs("count_if(before) AS n_before", "count_if(NOT before) AS n_after"))
        .selectExpr("*", "n_after = 0 AS deleted")
    )


def backfill_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing points and return each business's point with a ``filled`` flag."""
    table = create_working_copy(spark, data_dir)
    upkeep.backfill_points(table)
    backfilled_df = (
        read_establishments(spark, data_dir)
        .filter(NEEDS_POINT)
        .selectExpr("id", "true filled")
    )
    points_df = table.read().selectExpr(
        "id", "pt.x AS pt_x", "pt.y AS pt_y", "pt.srid AS pt_srid"
    )
    return points_df.join(backfilled_df, "id", "left").fillna({"filled": False})


def latitude_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy clustered by latitude and summarise it by one-degree band."""
    clustered_df = exports.write_by_latitude(
        read_establishments(spark, data_dir), new_checkpoint_path(spark, "layout")
    )
    return (
        clustered_df.selectExpr(
            "id", "IF(latitude BETWEEN -90 AND 90, latitude, NULL) AS latitude"
        )
        .groupBy(*exprs("int(floor(latitude)) AS band"))
        .agg(
            *exprs(
                "count(*) AS n_rows",
                "min(latitude) AS min_latitude",
                "max(latitude) AS max_latitude",
                "min(id) AS min_id",
                "max(id) AS max_id",
            )
        )
    )


def compact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the table in small batches, compact it, and return its rows."""
    establishments_df = read_establishments(spark, data_dir)
    table = upkeep.ensure_table(
        Warehouse.scratch(spark), buckets=estimate_bucket_count(establishments_df)
    )
    batch_size = min(
        max(establishments_df.count() // (table.buckets * _SMALL_FILES_PER_BUCKET), 1),
        _BATCH_ROWS,
    )
    table.stage(establishments_df, range(table.buckets), batch_size).commit()
    table.compact()
    return flatten_point(table.read(), "pt.srid AS pt_srid")


def export_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the businesses to the database at ``spark.platemap.jdbc.url`` and read them back.

    Defaults to an in-memory Derby database, which is visible only to its own process and
    therefore works only in local mode.
    """
    return exports.export_to_database(
        read_establishments(spark, data_dir), *_get_jdbc_target(spark)
    )


def refresh_database_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the businesses, refresh the downloaded feeds in the database, and return the rows.

    Creates a new table in the database used by ``export_to_database``.
    """
    (url, _), table_name = (
        _get_jdbc_target(spark),
        f"businesses_{uuid.uuid4().hex[:16]}",
    )
    exports.export_to_database(read_establishments(spark, data_dir), url, table_name)
    exports.add_primary_key(spark, {"url": url, "dbtable": table_name})
    pages_df, documents_df = (
        read_input(spark, data_dir, t) for t in ("index_pages", "feed_documents")
    )
    return load.load_database(
        pages_df, documents_df, Warehouse.scratch(spark), url, table_name=table_name
    )


def _get_jdbc_target(spark: SparkSession) -> tuple[str, str]:
    default_url = f"jdbc:derby:memory:platemap{uuid.uuid4().hex};create=true"
    url = spark.conf.get(JDBC_URL_SETTING, default_url)
    return url, spark.conf.get(JDBC_TABLE_SETTING, upkeep.DEFAULT_TABLE)
