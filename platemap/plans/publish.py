"""End-to-end pipeline: refresh the table, then publish the map layers."""

from pyspark.sql import DataFrame

from platemap.functions.scorecard import Scorecard
from platemap.plans.catchments import catchment_profile
from platemap.plans.hotspots import hygiene_hotspots
from platemap.plans.load import load_feeds
from platemap.plans.sites import SITE_RADIUS_M, hex_site_scores
from platemap.plans.upkeep import DEFAULT_TABLE
from platemap.sources.exports import by_latitude
from platemap.sources.warehouse import BucketedTable
from platemap.tasks import run_concurrently


def publish_served_copy(table: BucketedTable) -> str:
    """Overwrite the table's serving copy, optimised for viewport queries, and return its name."""
    name = f"{table.name}_by_latitude"
    table.warehouse.publish({name: by_latitude(table.read())})
    return name


def publish_layers(
    table: BucketedTable, model: Scorecard, viewport: str, radius: int
) -> None:
    """Replace the tables ``hotspots``, ``sites`` and ``catchments`` once all three are written.

    All three are computed from a fresh serving copy, so they reflect the same table snapshot.
    """
    establishments = table.warehouse.read(publish_served_copy(table))
    layer_builders = {
        "hotspots": lambda: hygiene_hotspots(establishments, viewport),
        "sites": lambda: hex_site_scores(establishments, viewport, radius, model),
        "catchments": lambda: catchment_profile(establishments, viewport, radius),
    }
    table.warehouse.publish(
        dict(
            zip(layer_builders, run_concurrently(table.spark, *layer_builders.values()))
        )
    )


def refresh_and_publish(
    index_pages: DataFrame,
    documents: DataFrame,
    model: Scorecard,
    schema: str,
    viewport: str,
    radius: int = SITE_RADIUS_M,
    table_name: str = DEFAULT_TABLE,
) -> None:
    """Load the feeds into ``schema.table_name`` and publish the map layers to the same schema."""
    publish_layers(
        load_feeds(index_pages, documents, schema, table_name), model, viewport, radius
    )
