"""Streaming monitors for daily data quality, low ratings near stores, and rating changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platemap.checkpoints import materialize, materialize_for_join
from platemap.functions.businesses import LOW_RATED, COORDINATE_COLUMNS
from platemap.functions.spaces import SPHERE, PAIR_DISTANCE_M, Neighbourhood
from platemap.functions.sql import exprs, aliased
from platemap.operators.neighbours import pairs_within
from platemap.operators.skew import lookup_join
from platemap.plans.catchments import CATCHMENT_RADIUS_M
from platemap.plans.records import check_feed_records, check_records
from platemap.sources.warehouse import BatchLog, BucketedTable, Warehouse
from platemap.streaming.runner import StreamJob

_DAY_MICROS = 86_400_000_000
_UTC_DAY_EXPR = "int(floor(unix_seconds(fetched_at) / 86400))"

_QUALITY_AGGREGATES = {
    "n_records": "count(*)",
    "n_rejected": "count(violation)",
    "n_unrated": "count_if(violation IS NULL AND ratingvalue IS NULL)",
    "n_unplaced": "count_if(violation IS NULL AND longitude IS NULL)",
    "n_late": f"count_if(unix_micros(landed_at) - unix_micros(fetched_at) > {_DAY_MICROS})",
}
_RATING_SCHEMA = {
    "record_id": "bigint",
    "id": "bigint",
    "ratingvalue": "smallint",
    "fetched_at": "timestamp",
}
_ALERT_SCHEMA = {
    "record_id": "bigint",
    "store_id": "bigint",
    **_RATING_SCHEMA,
    "distance_m": "double",
}
_RATING_CHANGE_SCHEMA = {
    "id": "bigint",
    "fetched_at": "timestamp",
    "old_rating": "smallint",
    "new_rating": "smallint",
}


def record_quality(warehouse: Warehouse, buckets: int) -> StreamJob:
    """Maintain ``record_quality``: total, invalid and late record counts per feed and UTC day.

    The counts are kept in Spark's state store, and each batch upserts only those it changed.
    """
    key_columns = {"url": "string", "fetch_day": "date"}
    columns = {**key_columns, **dict.fromkeys(_QUALITY_AGGREGATES, "bigint")}
    table = BucketedTable(
        warehouse, "record_quality", columns, list(key_columns), "fetch_day", buckets
    )

    def aggregate_counts(records_df: DataFrame) -> DataFrame:
        return (
            check_feed_records(records_df)
            .groupBy(
                "url", *exprs(f"date_from_unix_date({_UTC_DAY_EXPR}) AS fetch_day")
            )
            .agg(*exprs(*aliased(_QUALITY_AGGREGATES)))
        )

    return StreamJob(
        lambda counts_df, batch_id: table.merge(counts_df), table.read, aggregate_counts
    )


def low_rating_alerts(
    warehouse: Warehouse, stores_df: DataFrame, radius_m: float = CATCHMENT_RADIUS_M
) -> StreamJob:
    """Append each record of a low-rated business near a store to ``low_rating_alerts``."""
    table = BatchLog(warehouse, "low_rating_alerts", _ALERT_SCHEMA)
    stores_df = materialize(stores_df.select("id", *COORDINATE_COLUMNS))

    def filter_low_ratings(records_df: DataFrame) -> DataFrame:
        alert_condition = f"violation IS NULL AND longitude IS NOT NULL AND {LOW_RATED}"
        # Redeliveries are exact duplicates, so filter first to keep the deduplication state small.
        ratings_df = (
            check_records(records_df)
            .filter(alert_condition)
            .select(*_RATING_SCHEMA, *COORDINATE_COLUMNS)
        )
        return ratings_df.dropDuplicates(["record_id"])

    def write_batch(ratings_df: DataFrame, batch_id: int) -> None:
        alerts_df = (
            pairs_within(
                materialize(ratings_df), stores_df, Neighbourhood(SPHERE, radius_m)
            )
            .filter("id != other_id")
            .selectExpr(
                *_RATING_SCHEMA,
                "other_id AS store_id",
                f"{PAIR_DISTANCE_M} AS distance_m",
            )
        )
        table.write(batch_id, alerts_df)

    return StreamJob(write_batch, table.read, filter_low_ratings)


def rating_changes(
    warehouse: Warehouse, establishments_df: DataFrame, buckets: int
) -> StreamJob:
    """Maintain ``rating_changes``: each fetch in which a business's rating differs from the last.

    All valid ratings are stored in ``rating_history``. Each batch recomputes the change log of its
    businesses from their earliest new fetch onwards, so late fetches are ordered correctly. The
    state store tracks the days on which each business was fetched, so the history scan starts at
    the day of the preceding fetch.
    """
    history = BatchLog(warehouse, "rating_history", {**_RATING_SCHEMA, "day": "int"})
    key = ["id", "fetched_at"]
    table = BucketedTable(
        warehouse, "rating_changes", _RATING_CHANGE_SCHEMA, key, _UTC_DAY_EXPR, buckets
    )
    baseline_df = establishments_df.selectExpr(
        "id", "timestamp(NULL) AS fetched_at", "ratingvalue"
    )

    def get_ratings_and_fetch_days(records_df: DataFrame) -> DataFrame:
        valid_df = check_records(records_df).filter("violation IS NULL")
        ratings_df = valid_df.selectExpr(*_RATING_SCHEMA, f"{_UTC_DAY_EXPR} AS day")
        fetch_days_df = ratings_df.groupBy("id").agg(*exprs("collect_set(day) AS days"))
        return ratings_df.unionByName(fetch_days_df, allowMissingColumns=True)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        history.write(batch_id, batch_df.filter("days IS NULL"))
        aggregates = exprs(
            "min(fetched_at) AS since", "min(day) AS first_day", "max(days) AS days"
        )
        affected_df = materialize(batch_df.groupBy("id").agg(*aggregates))
        previous_day_expr = (
            "coalesce(array_max(filter(days, day -> day < first_day)), first_day)"
        )
        days = affected_df.selectExpr(
            f"{previous_day_expr} AS day_before", "explode(days) AS day"
        )
        days = (
            days.filter("day >= day_before").selectExpr("collect_set(day)").first()[0]
        )
        history_df = history.read().filter(F.col("day").isin(days))
        # Spark estimates batch size from compressed files and would broadcast millions of ids.
        affected_df, _ = materialize_for_join(affected_df["id", "since"])
        fetches_df = (
            lookup_join(history_df, affected_df, ["id"])
            .groupBy("id", "fetched_at", "since")
            .agg(*exprs("min_by(ratingvalue, record_id) AS ratingvalue"))
        )
        versions_df = _with_previous_rating(
            materialize(fetches_df.unionByName(baseline_df.join(affected_df, "id")))
        )
        recomputed_df = materialize(versions_df.filter("fetched_at >= since"))
        changes_df = recomputed_df.filter(
            "previous IS NOT NULL AND previous != rating"
        ).selectExpr(
            "id",
            "fetched_at",
            "previous.ratingvalue AS old_rating",
            "ratingvalue AS new_rating",
        )
        table.merge(changes_df, recomputed_df)

    return StreamJob(write_batch, table.read, get_ratings_and_fetch_days)


def _with_previous_rating(versions_df: DataFrame) -> DataFrame:
    """Add ``rating`` and ``previous`` as structs, to distinguish a null rating from a missing row.

    To limit skew from businesses with many fetches, the window is first partitioned by day. Only
    the first and last version of each day then go through the per-business window.
    """
    daily_window = f"OVER (PARTITION BY id, {_UTC_DAY_EXPR} ORDER BY fetched_at)"
    daily_df = versions_df.selectExpr("*", "struct(ratingvalue) AS rating").selectExpr(
        "*",
        f"lag(rating) {daily_window} AS previous",
        f"lag(rating) {daily_window} IS NULL OR lead(rating) {daily_window} IS NULL AS at_end",
    )
    previous_expr = (
        "coalesce(previous, lag(rating) OVER (PARTITION BY id ORDER BY fetched_at))"
    )
    boundary_df = daily_df.filter("at_end").withColumn(
        "previous", *exprs(previous_expr)
    )
    return daily_df.filter("NOT at_end").unionByName(boundary_df)
