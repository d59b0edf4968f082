"""Maintenance jobs for the stored establishments table.

The table is bucketed by feed because it is updated per feed. Every job is idempotent and can be
rerun after an interruption. Rejected records are written to ``<table>_record_rejects``.
"""

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize, materialize_for_join
from platemap.functions.businesses import NEEDS_POINT, POINT
from platemap.functions.sql import exprs
from platemap.operators.skew import lookup_join
from platemap.plans.records import (
    NEWEST_FIRST,
    enforce_unique_key,
    select_rejects,
    check_feed_records,
    get_first_valid_records,
)
from platemap.schemas import ESTABLISHMENTS
from platemap.sources.warehouse import (
    BucketedTable,
    PlainTable,
    StagedChange,
    Warehouse,
)
from platemap.tasks import parallelism

DEFAULT_TABLE = "establishments"


def ensure_table(
    warehouse: Warehouse, name: str = DEFAULT_TABLE, buckets: int | None = None
) -> BucketedTable:
    """Open or create the establishments table, then validate and probe it. Never drops it."""
    if PlainTable.exists(warehouse, name):
        table = PlainTable(warehouse, name, ESTABLISHMENTS, ["id"])
    else:
        buckets = buckets or parallelism(warehouse.spark)
        table = BucketedTable(warehouse, name, ESTABLISHMENTS, ["id"], "url", buckets)
    table.probe()
    return table


def with_points(establishments: DataFrame) -> DataFrame:
    """Fill in a missing ``pt`` for rows with valid coordinates."""
    return establishments.withColumn("pt", *exprs(f"coalesce(pt, {POINT})"))


def exclude_feeds(establishments: DataFrame, feeds: DataFrame) -> DataFrame:
    """Filter out rows from ``feeds``, which must be distinct. Rows with a null url are kept."""
    return lookup_join(establishments, feeds.select("url"), ["url"], "anti")


def backfill_points(table: BucketedTable) -> None:
    """Backfill missing points, rewriting only the affected buckets."""
    buckets = table.buckets_of(table.read().filter(NEEDS_POINT))
    table.restage(with_points(table.read(buckets)), buckets).commit()


def append_new_records(table: BucketedTable, feed_records: DataFrame) -> None:
    """Insert the first valid record of each business that is not already in the table."""
    validation = enforce_unique_key(
        materialize(check_feed_records(feed_records)), taken=table.read()
    )
    _publish_rejects(table, validation.rejected)
    table.append(validation.accepted)


def upsert_records(table: BucketedTable, feed_records: DataFrame) -> DataFrame:
    """Upsert the latest valid record of each business and return its ``id`` and ``action``."""
    checked = materialize(check_feed_records(feed_records))
    latest_records, _ = materialize_for_join(
        get_first_valid_records(checked, NEWEST_FIRST)
    )
    existing_ids = (
        table.read()
        .join(latest_records, "id", "semi")
        .selectExpr("id", "'replaced' AS action")
    )
    _publish_rejects(table, select_rejects(checked))
    table.merge(latest_records)
    return (
        latest_records.select("id")
        .join(existing_ids.distinct(), "id", "left")
        .fillna({"action": "inserted"})
    )


def preview_upsert(establishments: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Return the table contents that ``upsert_records`` would produce, without writing them."""
    latest_records = get_first_valid_records(
        materialize(check_feed_records(feed_records)), NEWEST_FIRST
    )
    return establishments.join(latest_records, "id", "anti").unionByName(
        latest_records.select(*ESTABLISHMENTS)
    )


def replace_feed_rows(table: BucketedTable, feed_records: DataFrame) -> None:
    """Replace the rows of each incoming feed with the valid records from its latest fetch."""
    latest_fetches = materialize(
        feed_records.groupBy("url").agg(*exprs("max(fetched_at) AS fetched_at"))
    )
    snapshots = lookup_join(
        feed_records, latest_fetches, latest_fetches.columns, "semi"
    )
    checked = materialize(check_feed_records(snapshots))
    validation = enforce_unique_key(
        checked, ["url"], taken=exclude_feeds(table.read(), latest_fetches)
    )
    _publish_rejects(table, validation.rejected)
    _stage_feed_replacement(table, latest_fetches, validation.accepted).commit()


def delete_feeds(table: BucketedTable, feeds: DataFrame) -> None:
    """Delete every business whose ``url`` is in ``feeds``, which must be distinct."""
    _stage_feed_replacement(table, feeds, table.read([])).commit()


def delete_unlisted_feeds(table: BucketedTable, links: DataFrame) -> None:
    """Delete the feeds no longer listed in ``links``. Rows with a null url are kept."""
    stored_feeds = table.read().select("url").filter("url IS NOT NULL").distinct()
    unlisted_feeds = stored_feeds.join(links.select("url").distinct(), "url", "anti")
    delete_feeds(table, materialize(unlisted_feeds))


def _stage_feed_replacement(
    table: BucketedTable, feeds: DataFrame, new_rows: DataFrame
) -> StagedChange:
    buckets = table.buckets_of(feeds)
    retained_rows = exclude_feeds(table.read(buckets), feeds)
    return table.stage(
        retained_rows.unionByName(new_rows.select(*table.columns)), buckets
    )


def _publish_rejects(table: BucketedTable, rejects: DataFrame) -> None:
    table.warehouse.publish({f"{table.name}_record_rejects": rejects})
