"""Parse, validate and deduplicate raw records for the establishments table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize
from platemap.functions.businesses import POINT
from platemap.functions.geodesy import coordinates_in_range
from platemap.functions.sql import exprs, aliased
from platemap.functions.text import try_parse_double, try_parse_integer
from platemap.operators.skew import reusable_lookup_join

MAX_TEXT_LENGTH = 180
MAX_URL_LENGTH = 512

NEWEST_FIRST = ("-unix_micros(fetched_at)", "record_id")

_RAW_COLUMNS = (
    "fhrsid",
    "businessname",
    "businesstype",
    "ratingvalue",
    "scores",
    "geocode",
)


def _score_expr(element: str) -> str:
    value = try_parse_integer(f"raw.scores.{element}", "smallint")
    return f"CASE WHEN raw.scores.structural IS NOT NULL THEN {value} END"


def _coordinate_expr(element: str) -> str:
    value = try_parse_double(f"raw.geocode.{element}")
    return f"CASE WHEN raw.geocode.longitude IS NOT NULL THEN {value} END"


# Scores are parsed only if a structural score is present, and coordinates only if a longitude is.
_TYPED_COLUMN_EXPRS = {
    "id": try_parse_integer("raw.fhrsid", "bigint"),
    "businessname": "raw.businessname",
    "businesstype": "raw.businesstype",
    "ratingvalue": try_parse_integer("raw.ratingvalue", "smallint"),
    "latitude": _coordinate_expr("latitude"),
    "longitude": _coordinate_expr("longitude"),
    "scoreh": _score_expr("hygiene"),
    "scores": _score_expr("structural"),
    "scorem": _score_expr("confidenceinmanagement"),
}

_VIOLATION_EXPR = f"""CASE
    WHEN id IS NULL THEN 'null_id'
    WHEN greatest(length(businessname), length(businesstype)) > {MAX_TEXT_LENGTH}
        OR length(url) > {MAX_URL_LENGTH} THEN 'too_long'
    WHEN raw.geocode.longitude IS NOT NULL
        AND (longitude IS NULL OR latitude IS NULL) THEN 'bad_coordinate'
    WHEN NOT {coordinates_in_range()} THEN 'out_of_bounds'
END"""


class ValidationResult(NamedTuple):
    """Records split into ``accepted`` (with point geometry) and ``rejected`` (with a reason)."""

    accepted: DataFrame
    rejected: DataFrame


def check_records(records: DataFrame) -> DataFrame:
    """Parse the raw columns and set ``violation`` to the first validation rule each row fails.

    The original strings are kept in the ``raw`` struct; other columns pass through.
    """
    passthrough_columns = [
        name for name in records.columns if name.lower() not in _RAW_COLUMNS
    ]
    return (
        records.selectExpr(
            *passthrough_columns, f"struct({', '.join(_RAW_COLUMNS)}) AS raw"
        )
        .selectExpr("*", *aliased(_TYPED_COLUMN_EXPRS))
        .selectExpr("*", f"{_VIOLATION_EXPR} AS violation")
    )


def check_feed_records(feed_records: DataFrame) -> DataFrame:
    """Deduplicate redelivered records by ``record_id``, then apply ``check_records``."""
    return check_records(feed_records.dropDuplicates(["record_id"]))


def get_first_valid_records(
    checked: DataFrame, order_by: Sequence[str], per: Sequence[str] = ("id",)
) -> DataFrame:
    """Return the first valid record for each ``per`` key, ordered by ``order_by``.

    Uses an aggregate rather than a window so that hot keys are reduced before the shuffle.
    """
    columns = ", ".join(
        name for name in checked.columns if name not in ("raw", "violation")
    )
    return (
        checked.filter("violation IS NULL")
        .groupBy(*per)
        .agg(
            *exprs(f"min_by(struct({columns}), struct({', '.join(order_by)})) AS first")
        )
        .select("first.*")
        .selectExpr("*", f"{POINT} AS pt")
    )


def select_rejects(
    checked: DataFrame, row_key: Sequence[str] = ("record_id",)
) -> DataFrame:
    """Return the records with a violation, projected to the rejects schema."""
    invalid = checked.filter("violation IS NOT NULL")
    return invalid.select(*row_key, "url", "fetched_at", "id", "raw", "violation")


def enforce_unique_key(
    checked: DataFrame,
    order_by: Sequence[str] = (),
    taken: DataFrame | None = None,
    row_key: Sequence[str] = ("record_id",),
    per: Sequence[str] = ("id",),
) -> ValidationResult:
    """Enforce key uniqueness on checked records, which must already be materialized.

    For each ``per`` key, the first valid record by ``order_by`` and then ``row_key`` is accepted,
    unless its id exists in ``taken`` (``id_taken``). Duplicates are rejected as ``duplicate_id``.
    """
    candidates = get_first_valid_records(checked, [*order_by, *row_key], per)
    if taken is None:
        candidates = candidates.selectExpr("*", "true AS accepted")
    else:
        existing_ids = taken.selectExpr("id", "false AS accepted")
        candidates = candidates.join(existing_ids, "id", "left").fillna(
            {"accepted": True}
        )
    candidates = materialize(candidates)
    reason = "coalesce(violation, CASE accepted WHEN false THEN 'id_taken' END, 'duplicate_id')"
    rejected = (
        checked.join(candidates.select(*row_key, "accepted"), list(row_key), "left")
        .filter("accepted IS NOT TRUE")
        .selectExpr("* EXCEPT (violation)", f"{reason} AS violation")
    )
    return ValidationResult(
        candidates.filter("accepted").drop("accepted"),
        select_rejects(rejected, row_key),
    )


def enforce_unique_listing_key(
    checked: DataFrame,
    order_by: Sequence[str],
    taken: DataFrame,
    row_key: Sequence[str],
) -> ValidationResult:
    """Enforce key uniqueness like ``enforce_unique_key``, optimized for mostly unique ids.

    Only the ids are shuffled to detect conflicts. Valid records without a conflict are accepted
    without being shuffled.
    """
    incoming_ids = checked.filter("violation IS NULL").selectExpr("id", "false AS held")
    conflicting_ids = materialize(
        incoming_ids.union(taken.selectExpr("id", "true AS held"))
        .groupBy("id")
        .agg(*exprs("count_if(NOT held) AS n_listed", "any(held) AS held"))
        .filter("n_listed + int(held) > 1")
    )
    flagged = reusable_lookup_join(
        checked, conflicting_ids.select("id", "held"), ["id"], "left"
    )
    is_valid_and_unique = "violation IS NULL AND held IS NULL"
    unresolved = materialize(
        flagged.filter(f"NOT ({is_valid_and_unique})").select(*checked.columns)
    )
    accepted, rejected = enforce_unique_key(
        unresolved, order_by, conflicting_ids.filter("held"), row_key
    )
    unique_records = flagged.filter(is_valid_and_unique).selectExpr(
        "*", f"{POINT} AS pt"
    )
    return ValidationResult(
        unique_records.select(*accepted.columns).union(accepted), rejected
    )


def validate_feed_records(feed_records: DataFrame) -> ValidationResult:
    """Apply row-level validation and enforce unique ids within each feed snapshot."""
    return enforce_unique_key(
        materialize(check_feed_records(feed_records)), per=("id", "url", "fetched_at")
    )
