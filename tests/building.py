"""Test data builders. All businesses, feeds and addresses in the tests are synthetic."""

from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platemap import schemas
from platemap.functions.geodesy import FLAT_DEGREES_SRID

POINTS_SCHEMA = {"id": "bigint", "longitude": "double", "latitude": "double"}


def make_df(spark, columns, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schemas.to_ddl(columns))
    rows = [row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def day(offset, **kwargs):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days=offset, **kwargs)


def make_business(
    id, x=None, y=None, name="Shop", business_type=None, rating=None, **overrides
):
    """Build an establishments row, with a point if coordinates are given."""
    point = None if x is None else {"x": x, "y": y, "srid": FLAT_DEGREES_SRID}
    attributes = {
        "id": id,
        "businessname": name,
        "businesstype": business_type,
        "ratingvalue": rating,
    }
    return {**attributes, "longitude": x, "latitude": y, "pt": point, **overrides}


def make_feed_xml(*businesses):
    """Build feed XML from (id, rating) pairs."""
    details = (
        f"<EstablishmentDetail><FHRSID>{id}</FHRSID><RatingValue>{rating}</RatingValue>"
        "</EstablishmentDetail>"
        for id, rating in businesses
    )
    return f"<Feed>{''.join(details)}</Feed>"
