"""Rebuild the history that refreshes overwrite: when businesses were listed, changed or removed."""

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize
from platemap.functions.sql import exprs
from platemap.operators.skew import lookup_join
from platemap.plans.load import DETAILS, SNAPSHOT, read_records, snapshots_in
from platemap.plans.records import get_first_valid_records

_FETCH_ORDER_WINDOW = "OVER (PARTITION BY url, id ORDER BY fetched_at)"


def listing_history(establishments: DataFrame, documents: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history per feed and business, merging consecutive identical listings.

    A feed's stored rows have no timestamp and sort first, followed by its readable snapshots.
    A version lasts from ``valid_from`` to ``valid_to``, when it was ``changed`` or ``removed``.
    Each window partition holds at most one row per snapshot of a single feed.
    """
    records = materialize(read_records(documents.filter("url IS NOT NULL")).drop("raw"))
    next_fetch_expr = (
        "lead(fetched_at) OVER (PARTITION BY url ORDER BY fetched_at) AS next_at"
    )
    readable_snapshots = snapshots_in(records).filter("readable")
    snapshots = materialize(readable_snapshots.selectExpr(*SNAPSHOT, next_fetch_expr))
    first_fetches = snapshots.groupBy("url").agg(*exprs("min(fetched_at) AS next_at"))

    columns = ["url", "id", f"struct({', '.join(DETAILS)}) AS details", "next_at"]
    stored = lookup_join(
        establishments.filter("url IS NOT NULL"), first_fetches, ["url"], "left"
    )
    fetched = lookup_join(
        get_first_valid_records(records, DETAILS, [*SNAPSHOT, "id"]),
        snapshots,
        SNAPSHOT,
    )
    listings = stored.selectExpr(*columns, "timestamp(NULL) AS fetched_at").union(
        fetched.selectExpr(*columns, "fetched_at")
    )

    same_version_expr = f"lag(next_at) {_FETCH_ORDER_WINDOW} = fetched_at AND lag(details) {_FETCH_ORDER_WINDOW} = details"
    end_reason_expr = f"""CASE WHEN lead(fetched_at) {_FETCH_ORDER_WINDOW} = next_at THEN 'changed'
                      WHEN next_at IS NOT NULL THEN 'removed' END"""
    return (
        listings.selectExpr(
            "*", f"{same_version_expr} AS goes_on", f"{end_reason_expr} AS ended_by"
        )
        .selectExpr(
            "*", f"int(count_if(goes_on IS NOT TRUE) {_FETCH_ORDER_WINDOW}) AS version"
        )
        .groupBy("url", "id", "version")
        .agg(
            *exprs("min(struct(fetched_at, details)) AS first"),
            *exprs("max(struct(fetched_at, next_at, ended_by)) AS last"),
        )
        .selectExpr(
            "url",
            "id",
            "version",
            "first.details.*",
            "first.fetched_at AS valid_from",
            "last.next_at AS valid_to",
            "last.ended_by",
        )
    )
