"""Test that hotspot requests submitted through SQL match direct API calls."""

from platemap import schemas
from platemap.checkpoints import new_checkpoint_path
from platemap.plans.hotspots import DbscanParams, hygiene_hotspots
from platemap.queries.common import QUADRANTS, read_establishments
from platemap.queries.serving import sql_hotspots_on_demand
from platemap.streaming.requests import serve_hotspot_requests
from tests.building import make_business, make_df
from tests.comparing import assert_same_rows

FULL_AREA_WKT = "POLYGON((0 0, 2 0, 2 2, 0 2, 0 0))"
LEFT_HALF_WKT = "POLYGON((0 0, 1.0025 0, 1.0025 2, 0 2, 0 0))"
EMPTY_AREA_WKT = "POLYGON((5 5, 6 5, 6 6, 5 5))"


def test_sql_hotspots_match_direct_call_for_each_quadrant(spark, small_dir):
    establishments = read_establishments(spark, small_dir)
    responses = sql_hotspots_on_demand(spark, small_dir)
    assert (
        responses.columns == "pane id bin_num kpi_per_km2 shape surface_km cnt".split()
    )
    expected = [
        (quadrant, *row)
        for quadrant, extent in QUADRANTS.items()
        for row in hygiene_hotspots(establishments, extent)
        .select(responses.columns[1:])
        .collect()
    ]
    assert expected and not spark.streams.active
    assert_same_rows(responses.collect(), expected)


def test_requests_are_processed_once_against_current_table_state(spark, warehouse):
    businesses = [
        make_business(n, 1 + n // 2 / 1000, 1 + n % 2 / 1000, rating=1)
        for n in range(12)
    ]
    warehouse.publish(
        {"shops": make_df(spark, schemas.ESTABLISHMENTS, businesses[:10])}
    )
    client = spark.newSession()
    checkpoint_path = new_checkpoint_path(spark, "progress")
    client.sql(f"USE {warehouse.schema}")

    def process_pending_requests():
        query = serve_hotspot_requests(
            warehouse, "shops", checkpoint_path, None, DbscanParams(min_pts=4)
        )
        query.awaitTermination()

    def submit_and_process(*requests):
        for request in requests:
            client.sql("INSERT INTO hotspot_requests VALUES (?, ?)", list(request))
        process_pending_requests()

    process_pending_requests()
    submit_and_process(("none", None), ("point", "POINT(1 1)"))
    submit_and_process(
        ("whole", FULL_AREA_WKT),
        ("whole", FULL_AREA_WKT),
        ("same", FULL_AREA_WKT),
        ("left", LEFT_HALF_WKT),
        ("sea", EMPTY_AREA_WKT),
    )
    make_df(client, schemas.ESTABLISHMENTS, businesses[10:]).write.insertInto("shops")
    submit_and_process(("later", FULL_AREA_WKT))

    counts = client.sql("SELECT ticket, cnt FROM hotspot_answers").collect()
    assert sorted(counts) == [("later", 12), ("left", 6), ("same", 10), ("whole", 10)]
    receipts = client.sql("SELECT ticket, usable FROM hotspot_receipts").collect()
    request_ids = "later left none point same sea whole".split()
    assert sorted(receipts) == [
        (request_id, request_id not in ("none", "point")) for request_id in request_ids
    ]
