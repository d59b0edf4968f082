"""Shared predicates and column expressions for the establishments table."""

from platemap.functions.geodesy import FLAT_DEGREES_SRID, coordinates_in_range
from platemap.functions.sql import string
from platemap.functions.text import matches_prefix

COORDINATE_COLUMNS = ("longitude", "latitude")

# The trailing space prevents the prefix from matching longer words.
DEFAULT_CHAIN = "tavo "

HAS_VALID_POINT = f"(pt IS NOT NULL AND {coordinates_in_range()})"
NEEDS_POINT = f"(pt IS NULL AND {coordinates_in_range()})"
LOW_RATED = "(ratingvalue <= 3)"

POINT = (
    f"CASE WHEN {coordinates_in_range()}"
    f" THEN struct(longitude AS x, latitude AS y, {FLAT_DEGREES_SRID} AS srid) END"
)


def in_chain(chain_prefix: str = DEFAULT_CHAIN) -> str:
    """Check whether the business name starts with the prefix, ignoring case; false if null."""
    return f"coalesce({matches_prefix('businessname', string(chain_prefix))}, false)"
