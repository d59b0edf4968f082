"""Explicit schemas for the input tables. The library never uses schema inference."""

from collections.abc import Mapping

Columns = Mapping[str, str]

BUSINESS = {
    "id": "bigint",
    "businessname": "string",
    "businesstype": "string",
    "ratingvalue": "smallint",
    "latitude": "double",
    "longitude": "double",
    "scoreh": "smallint",
    "scores": "smallint",
    "scorem": "smallint",
    "url": "string",
}

ESTABLISHMENTS = {**BUSINESS, "pt": "struct<x:double,y:double,srid:int>"}

INDEX_PAGES = {"page_id": "bigint", "url": "string", "html": "string"}

FEED_DOCUMENTS = {
    "file_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
    "xml": "string",
}

FEED_RECORDS = {
    "record_id": "bigint",
    "url": "string",
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
    "fhrsid": "string",
    "businessname": "string",
    "businesstype": "string",
    "ratingvalue": "string",
    "scores": "struct<hygiene:string,structural:string,confidenceinmanagement:string>",
    "geocode": "struct<longitude:string,latitude:string>",
}

LOAD_TIMINGS = {
    "load_id": "bigint",
    "url": "string",
    "started_at": "timestamp",
    "finished_at": "timestamp",
}

VIEWPORTS = {
    "viewport_id": "bigint",
    "requested_at": "timestamp",
    "view_extent": "string",
    "radius": "int",
}

NAME_SEARCHES = {"search_id": "bigint", "requested_at": "timestamp", "prefix": "string"}

MODEL_SEGMENTS = {
    "segment_id": "bigint",
    "feature": "string",
    "seq": "int",
    "kind": "string",
    "bound": "double",
    "slope": "double",
    "intercept": "double",
}

INPUT_TABLES = {
    "establishments": ESTABLISHMENTS,
    "index_pages": INDEX_PAGES,
    "feed_documents": FEED_DOCUMENTS,
    "feed_records": FEED_RECORDS,
    "load_timings": LOAD_TIMINGS,
    "viewports": VIEWPORTS,
    "name_searches": NAME_SEARCHES,
    "model_segments": MODEL_SEGMENTS,
}


def to_ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
