"""Hotspot detection queries for low-rated businesses in the country."""

from pyspark.sql import DataFrame, SparkSession

from platemap.checkpoints import materialize
from platemap.plans import hotspots
from platemap.plans.upkeep import preview_upsert
from platemap.queries.common import COUNTRY, read_establishments
from platemap.sources.inputs import read_input


def hygiene_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotspot's outline, area, count, density and density class."""
    return hotspots.hygiene_hotspots(read_establishments(spark, data_dir), COUNTRY)


def dbscan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each low-rated business with its DBSCAN cluster and role."""
    return hotspots.dbscan_labels(_load_low_rated_points(spark, data_dir))


def approx_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate preview clusters with a 20% tolerance on the neighbour distance."""
    return hotspots.approx_hotspots(_load_low_rated_points(spark, data_dir))


def hotspot_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hotspot's concave hull and its area."""
    return hotspots.hotspot_outlines(_load_low_rated_points(spark, data_dir))


def hotspot_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on all businesses and stores covered by each hotspot."""
    return hotspots.hotspot_exposure(read_establishments(spark, data_dir), COUNTRY)


def hotspot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hotspots before and after upserting the incoming feed records."""
    merged_df = preview_upsert(
        read_establishments(spark, data_dir),
        read_input(spark, data_dir, "feed_records"),
    )
    updated_points_df = materialize(
        hotspots.select_low_rated_points(merged_df, COUNTRY)
    )
    return hotspots.hotspot_changes(
        _load_low_rated_points(spark, data_dir), updated_points_df
    )


def ground_distance_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster low-rated businesses at a ground distance of 250 metres, with no extent filter."""
    return hotspots.ground_distance_hotspots(
        hotspots.select_low_rated_points(read_establishments(spark, data_dir))
    )


def hotspot_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster counts and sizes for nine parameter combinations."""
    return hotspots.hotspot_parameter_sweep(_load_low_rated_points(spark, data_dir))


def core_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighbour distance at which each low-rated business becomes a core point."""
    return hotspots.core_distances(_load_low_rated_points(spark, data_dir))


def _load_low_rated_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return hotspots.select_low_rated_points(
        read_establishments(spark, data_dir), COUNTRY
    )
