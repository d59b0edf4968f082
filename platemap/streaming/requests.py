"""On-demand hotspots for an interactive map client that can only issue SQL.

Clustering is iterative and cannot run as a single SQL statement. Instead, the client inserts a
request into a table and a streaming job writes the response::

    INSERT INTO food.hotspot_requests VALUES ('my-ticket', 'POLYGON((...))');
    SELECT usable FROM food.hotspot_receipts WHERE ticket = 'my-ticket';  -- poll for a row
    SELECT * FROM food.hotspot_answers WHERE ticket = 'my-ticket';
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from platemap.checkpoints import materialize
from platemap.functions.shapes import BOUNDS
from platemap.plans.hotspots import (
    DEFAULT_DBSCAN_PARAMS,
    DbscanParams,
    requested_hotspots,
)
from platemap.plans.viewports import ViewportRequests
from platemap.sources.warehouse import BatchLog, Warehouse
from platemap.streaming.runner import StreamJob

REQUESTS = "hotspot_requests"
RECEIPTS = "hotspot_receipts"
ANSWERS = "hotspot_answers"

_REQUEST_SCHEMA = {"ticket": "string", "view_extent": "string"}
_RESPONSE_SCHEMA = {
    "ticket": "string",
    "id": "bigint",
    "bin_num": "int",
    "kpi_per_km2": "double",
    "shape": "string",
    "surface_km": "double",
    "cnt": "int",
    **dict.fromkeys(BOUNDS, "double"),
}


def serve_hotspot_requests(
    warehouse: Warehouse,
    table_name: str,
    checkpoint_location: str,
    trigger_interval: str | None = "1 second",
    dbscan_params: DbscanParams = DEFAULT_DBSCAN_PARAMS,
) -> StreamingQuery:
    """Create the request, receipt and answer tables if needed, and start serving requests.

    A request has a unique, client-generated ``ticket`` and a WKT ``view_extent``. The response is
    the result of ``hygiene_hotspots`` on the table at processing time. The receipt is written once
    the response is complete; an invalid or empty viewport gets only a receipt. Requests in the same
    micro-batch are deduplicated and clustered independently in one job. A receipt's ``part``
    identifies the partition that holds its response.

    The query polls every ``trigger_interval``. If that is None, it stops when no requests are
    pending. Restarting with the same ``checkpoint_location`` resumes where it left off.
    """
    spark = warehouse.spark
    warehouse.register(REQUESTS, _REQUEST_SCHEMA, warehouse.new_version(REQUESTS))
    receipts = BatchLog(warehouse, RECEIPTS, {**_REQUEST_SCHEMA, "usable": "boolean"})
    responses = BatchLog(warehouse, ANSWERS, _RESPONSE_SCHEMA)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        tickets_df = batch_df.distinct().selectExpr(
            "*", "monotonically_increasing_id() AS viewport_id"
        )
        tickets_df = materialize(tickets_df)
        requests = ViewportRequests(tickets_df)
        spark.catalog.refreshTable(warehouse.qualified(table_name))
        candidates_df = warehouse.read(table_name).filter(requests.envelope_holds())
        hotspots_df = requests.reply_with_all(
            requested_hotspots(candidates_df, requests, dbscan_params)
        )
        responses.write(batch_id, hotspots_df.join(tickets_df, "viewport_id"))
        valid_extents_df = requests.areas.selectExpr("view_extent", "true AS usable")
        receipts.write(
            batch_id,
            tickets_df.join(valid_extents_df, "view_extent", "left").fillna(False),
        )

    stream_df = spark.readStream.table(warehouse.qualified(REQUESTS))
    return StreamJob(write_batch, responses.read).start(
        stream_df, checkpoint_location, trigger_interval
    )
