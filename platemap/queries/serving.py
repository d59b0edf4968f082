"""Queries that serve analyses to the map as published layers and through SQL."""

from functools import partial, reduce
from threading import Semaphore

from pyspark.sql import DataFrame, SparkSession

from platemap.checkpoints import materialize, new_checkpoint_path
from platemap.functions.scorecard import Scorecard
from platemap.functions.sql import string
from platemap.plans.load import load_feeds
from platemap.plans.publish import publish_served_copy, refresh_and_publish
from platemap.plans.sites import SITE_RADIUS_M
from platemap.plans.sql_functions import register_sql_functions
from platemap.plans.upkeep import DEFAULT_TABLE, ensure_table
from platemap.plans.viewports import ViewportRequests, viewport_box_ratings
from platemap.queries.common import (
    COUNTRY,
    QUADRANTS,
    read_establishments,
    union_results,
    load_site_model,
    create_working_copy,
)
from platemap.schemas import ESTABLISHMENTS
from platemap.sources.inputs import input_path, read_input
from platemap.sources.warehouse import BucketedTable, Warehouse
from platemap.streaming.requests import (
    ANSWERS,
    RECEIPTS,
    REQUESTS,
    serve_hotspot_requests,
)
from platemap.tasks import run_concurrently

_PANE_RADIUS_M = 150

# Limit concurrency because query planning is memory-intensive regardless of table size.
_MAX_CONCURRENT_CALLS = 3


def refresh_and_publish_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the table, publish the three layers, and return one measure per layer row."""
    warehouse = create_working_copy(spark, data_dir).warehouse
    pages_df, documents_df = (
        read_input(spark, data_dir, t) for t in ("index_pages", "feed_documents")
    )
    refresh_and_publish(
        pages_df,
        documents_df,
        load_site_model(spark, data_dir),
        warehouse.schema,
        COUNTRY,
    )
    measures = {"hotspots": "cnt", "sites": "site_score", "catchments": "total_cnt"}
    return union_results(
        "layer", {name: (warehouse.read(name), m) for name, m in measures.items()}
    )


def sql_table_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call each analysis as a SQL table function and return one measure per result row."""
    warehouse = Warehouse.scratch(spark)
    warehouse.register(
        DEFAULT_TABLE, ESTABLISHMENTS, input_path(data_dir, "establishments")
    )
    register_sql_functions(
        warehouse, DEFAULT_TABLE, load_site_model(spark, data_dir), COUNTRY
    )

    def select_from(function_call: str) -> DataFrame:
        return warehouse.sql(f"SELECT * FROM {function_call}")

    country_args = f"{string(COUNTRY)}, {SITE_RADIUS_M}"
    results = {
        "find_businesses": (select_from("find_businesses('tavo')"), "ratingvalue"),
        "find_all": (select_from("find_businesses()"), "ratingvalue"),
        "hygiene_hotspots": (
            select_from(f"hygiene_hotspots({string(COUNTRY)})"),
            "cnt",
        ),
        "hex_site_scores": (
            select_from(f"hex_site_scores({country_args})"),
            "site_score",
        ),
        "catchment_profile": (
            select_from(f"catchment_profile({country_args})"),
            "total_cnt",
        ),
    }
    return union_results("analysis", results)


def shared_sql_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the SQL functions and call them from another session for each map quadrant."""
    warehouse = create_working_copy(spark, data_dir).warehouse
    warehouse.publish({"model_segments": read_input(spark, data_dir, "model_segments")})
    model = Scorecard.from_table(warehouse.read("model_segments"))
    register_sql_functions(warehouse, DEFAULT_TABLE, model)
    client_session = spark.newSession()
    client_session.sql(f"USE {warehouse.schema}")
    semaphore = Semaphore(_MAX_CONCURRENT_CALLS)

    def run_analysis(
        analysis: str, pane: str, sql_args: str, measure: str
    ) -> DataFrame:
        columns = f"'{analysis}' AS analysis, '{pane}' AS pane, id, double({measure}) AS measure"
        with semaphore:
            return materialize(
                client_session.sql(f"SELECT {columns} FROM {analysis}({sql_args})")
            )

    tasks = [partial(run_analysis, "find_businesses", "all", "'tavo'", "ratingvalue")]
    for pane, extent in QUADRANTS.items():
        sql_args = f"{string(extent)}, {_PANE_RADIUS_M}"
        tasks.append(
            partial(run_analysis, "hex_site_scores", pane, sql_args, "site_score")
        )
        tasks.append(
            partial(run_analysis, "catchment_profile", pane, sql_args, "total_cnt")
        )
    warehouse.publish(
        {"answers": reduce(DataFrame.union, run_concurrently(client_session, *tasks))}
    )
    return warehouse.read("answers")


def sql_hotspots_on_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request on-demand hotspot clustering for each map quadrant via SQL and return the results."""
    warehouse = create_working_copy(spark, data_dir).warehouse
    streaming_query = serve_hotspot_requests(
        warehouse, DEFAULT_TABLE, new_checkpoint_path(spark, "progress")
    )
    requests_table, receipts_table, answers_table = map(
        warehouse.qualified, (REQUESTS, RECEIPTS, ANSWERS)
    )
    try:
        request_values = (
            f"({string(pane)}, {string(extent)})" for pane, extent in QUADRANTS.items()
        )
        spark.sql(f"INSERT INTO {requests_table} VALUES {', '.join(request_values)}")
        while spark.sql(f"SELECT count(*) FROM {receipts_table}").first()[0] < len(
            QUADRANTS
        ):
            if streaming_query.awaitTermination(timeout=1):
                raise RuntimeError("the hotspot job was stopped before it had answered")
    finally:
        streaming_query.stop()
    columns = "ticket AS pane, id, bin_num, kpi_per_km2, shape, surface_km, cnt"
    return spark.sql(f"SELECT {columns} FROM {answers_table}")


def adopt_and_serve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a plain Parquet table and query all viewports before and after refreshing it."""
    warehouse = Warehouse.scratch(spark)
    viewports_df = read_input(spark, data_dir, "viewports")
    read_establishments(spark, data_dir).write.saveAsTable(
        warehouse.qualified(DEFAULT_TABLE), "parquet"
    )
    pages_df, documents_df = (
        read_input(spark, data_dir, t) for t in ("index_pages", "feed_documents")
    )
    requests = ViewportRequests(viewports_df)

    def serve_viewports(stage: str, table: BucketedTable) -> DataFrame:
        ratings_df = viewport_box_ratings(
            warehouse.read(publish_served_copy(table)), requests
        )
        return materialize(ratings_df.selectExpr(f"{string(stage)} AS stage", "*"))

    before_df = serve_viewports("before", ensure_table(warehouse))
    return before_df.union(
        serve_viewports("after", load_feeds(pages_df, documents_df, warehouse.schema))
    )
