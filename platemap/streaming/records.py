"""Streaming upserts that track the latest version of each business.

Spark's state store holds the latest version of every id and emits only the ids present in each
micro-batch. Those rows are upserted directly into the tables.
"""

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize, materialize_for_join
from platemap.functions import features
from platemap.functions.businesses import POINT
from platemap.functions.geodesy import is_projectable
from platemap.functions.hexagons import CELL_COLUMNS, HexGrid
from platemap.functions.sql import double, exprs, aliased
from platemap.plans.records import NEWEST_FIRST, select_rejects, check_records
from platemap.schemas import ESTABLISHMENTS, FEED_RECORDS
from platemap.sources.inputs import create_empty_input
from platemap.sources.warehouse import BucketedTable, Warehouse
from platemap.streaming.runner import StreamJob
from platemap.tasks import run_concurrently

HEX_WIDTH_M = 560

_VERSION_SCHEMA = {"fetched_at": "timestamp", "record_id": "bigint"}
_LATEST_RECORD_EXPR = f"min_by(struct(*), struct({', '.join(NEWEST_FIRST)})) AS newest"

# Bucket cells by region so that a batch from a few feeds reads only a few buckets.
_REGION_EXPR = "shiftright(cell_row, 6), shiftright(cell_col, 6)"


def ensure_versioned_table(
    warehouse: Warehouse, name: str, buckets: int
) -> BucketedTable:
    """Get or create an establishments table that tracks each row's source record."""
    return BucketedTable(
        warehouse, name, {**ESTABLISHMENTS, **_VERSION_SCHEMA}, ["id"], "url", buckets
    )


def with_initial_version(establishments_df: DataFrame) -> DataFrame:
    """Add null version columns (see ``ensure_versioned_table``) that any record supersedes."""
    return establishments_df.selectExpr(
        "*", *(f"{dtype}(NULL) {name}" for name, dtype in _VERSION_SCHEMA.items())
    )


def record_upsert(table: BucketedTable) -> StreamJob:
    """Upsert records into a versioned table; a late, older record never replaces a newer one.

    Records that fail row-level validation are written to ``<table>_rejects``.
    """
    reject_columns = dict(
        select_rejects(
            check_records(create_empty_input(table.spark, FEED_RECORDS))
        ).dtypes
    )
    name = f"{table.name}_rejects"
    rejects = BucketedTable(
        table.warehouse, name, reject_columns, ["record_id"], "url", table.buckets
    )

    def get_latest_records(records_df: DataFrame) -> DataFrame:
        checked_df = check_records(records_df).withColumn(
            "raw", *exprs("nvl2(violation, raw, NULL)")
        )
        dedup_key = exprs(
            "violation IS NULL AS valid", "nvl2(violation, record_id, id) AS subject"
        )
        return (
            checked_df.groupBy(*dedup_key)
            .agg(*exprs(_LATEST_RECORD_EXPR))
            .select("newest.*")
        )

    def write_batch(checked_df: DataFrame, batch_id: int) -> None:
        checked_df = materialize(checked_df)
        valid_df = checked_df.filter("violation IS NULL").selectExpr(
            "*", f"{POINT} AS pt"
        )
        run_concurrently(
            table.spark,
            lambda: rejects.merge(select_rejects(checked_df)),
            lambda: table.merge(valid_df),
        )

    return StreamJob(write_batch, table.read, get_latest_records)


def hex_features(
    warehouse: Warehouse, buckets: int, width_m: float = HEX_WIDTH_M
) -> StreamJob:
    """Maintain ``hex_features``: aggregate features for each non-empty cell of a fixed grid.

    ``hex_members`` holds each business's latest version and cell. Both tables are bucketed by
    region. The state store also tracks every bucket a business has been in, so a batch reads only
    those buckets and rewrites only the old and new cells of its businesses.
    """
    cell_schema = dict.fromkeys(CELL_COLUMNS, "bigint")
    member_schema = {
        name: ESTABLISHMENTS[name] for name in ("id", "businesstype", "ratingvalue")
    }
    count_schema = dict.fromkeys(("total_cnt", *features.COUNTS), "int")
    members, cells = (
        BucketedTable(
            warehouse, name, {**cell_schema, **columns}, key, _REGION_EXPR, buckets
        )
        for name, columns, key in (
            ("hex_members", {**member_schema, **_VERSION_SCHEMA}, ["id"]),
            ("hex_features", {**count_schema, "avg_bar": "double"}, CELL_COLUMNS),
        )
    )
    grid = HexGrid("0D", "0D", double(width_m))

    def get_latest_members(records_df: DataFrame) -> DataFrame:
        return (
            check_records(records_df)
            .filter("violation IS NULL")
            .selectExpr("*", *aliased(grid.cell_columns()))
            .selectExpr(
                *member_schema,
                *_VERSION_SCHEMA,
                *(f"IF({is_projectable()}, {c}, NULL) {c}" for c in CELL_COLUMNS),
            )
            .groupBy("id")
            .agg(*exprs(_LATEST_RECORD_EXPR, f"collect_set({members.bucket}) AS homes"))
            .select("newest.*", "homes")
        )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        updates_df, _ = materialize_for_join(updates_df)
        buckets_df = updates_df.selectExpr("explode(homes) AS home").selectExpr(
            "collect_set(home)"
        )
        updates_df = updates_df.select(*members.columns)
        existing_df = members.read(buckets_df.first()[0])
        old_and_new_df = existing_df.join(updates_df, "id", "semi").unionByName(
            updates_df
        )
        affected_cells_df, _ = materialize_for_join(
            old_and_new_df.select(*CELL_COLUMNS).distinct()
        )
        features_df = (
            existing_df.join(updates_df, "id", "anti")
            .unionByName(updates_df)
            .groupBy(*CELL_COLUMNS)
            .agg(*features.sum_measures())
            .join(affected_cells_df, list(CELL_COLUMNS), "semi")
            .selectExpr(*CELL_COLUMNS, *aliased(features.count_features()))
            .withColumnRenamed("avg_rating_bar", "avg_bar")
        )
        # Merge cells first: once members are updated, a replay cannot find their previous cells.
        cells.merge(features_df, affected_cells_df)
        members.merge(updates_df)

    return StreamJob(write_batch, cells.read, get_latest_members)
