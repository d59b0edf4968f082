"""Batch queries over the full viewport request log."""

from pyspark.sql import DataFrame, SparkSession

from platemap.plans import catchments, hotspots, sites, viewports
from platemap.queries.common import read_establishments, load_site_model
from platemap.sources.inputs import read_input


def viewport_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewport's validity, bounding box and area."""
    return viewports.viewport_envelopes(_log(spark, data_dir))


def viewport_grid_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the size of each viewport's site grid."""
    return viewports.viewport_grid_sizes(_log(spark, data_dir))


def buffered_viewports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buffer each viewport by 50 metres."""
    return viewports.buffered_viewports(_log(spark, data_dir))


def viewport_box_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the businesses in each viewport's bounding box."""
    return viewports.viewport_box_counts(
        read_establishments(spark, data_dir), _log(spark, data_dir)
    )


def businesses_in_viewports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each viewport to the businesses it contains."""
    return viewports.businesses_in_viewports(
        read_establishments(spark, data_dir), _log(spark, data_dir)
    )


def viewport_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of business types and ratings in each viewport."""
    return viewports.viewport_profiles(
        read_establishments(spark, data_dir), _log(spark, data_dir)
    )


def viewport_catchments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute catchments for the stores in each viewport, using its requested radius."""
    return catchments.viewport_catchments(
        read_establishments(spark, data_dir), _log(spark, data_dir)
    )


def viewport_site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each viewport's candidate hex cells, treating its radius as a ground distance."""
    model = load_site_model(spark, data_dir)
    return sites.viewport_site_scores(
        read_establishments(spark, data_dir), _log(spark, data_dir), model
    )


def viewport_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hotspots in each viewport."""
    return hotspots.viewport_hotspots(
        read_establishments(spark, data_dir), _log(spark, data_dir)
    )


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "viewports")
