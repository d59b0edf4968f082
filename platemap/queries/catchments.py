"""Catchment and competition queries for chain stores and other businesses."""

from pyspark.sql import DataFrame, SparkSession

from platemap.plans import catchments, competition
from platemap.queries.common import COUNTRY, read_establishments, stores


def catchment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the businesses within 200 metres of each store in the country."""
    return catchments.catchment_profile(read_establishments(spark, data_dir), COUNTRY)


def catchment_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's catchment circle as a polygon."""
    return catchments.catchment_circles(stores(spark, data_dir))


def catchment_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each store's catchment in four concentric rings up to one kilometre."""
    return catchments.catchment_rings(read_establishments(spark, data_dir))


def band_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each store to the businesses in a small latitude/longitude box around it."""
    return catchments.band_pairs(
        stores(spark, data_dir), read_establishments(spark, data_dir)
    )


def radius_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each store to the businesses within 500 metres."""
    return catchments.radius_pairs(
        stores(spark, data_dir), read_establishments(spark, data_dir)
    )


def feed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the eight business features by feed."""
    return catchments.feed_features(read_establishments(spark, data_dir))


def neighbourhood_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbourhood features within 200 metres of each geocoded business."""
    return catchments.neighbourhood_features(read_establishments(spark, data_dir))


def chain_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare all chains by the density and ratings of nearby businesses."""
    return catchments.chain_comparison(read_establishments(spark, data_dir))


def approx_neighbour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of businesses within one kilometre of each business."""
    return catchments.approx_neighbour_counts(read_establishments(spark, data_dir))


def nearest_chain_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest store for each business outside the chain."""
    return competition.nearest_chain_store(read_establishments(spark, data_dir))


def nearest_rivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest competing sandwich shops for each store."""
    return competition.nearest_rivals(read_establishments(spark, data_dir))


def catchment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stores whose 200-metre catchments share businesses."""
    return competition.catchment_overlap(read_establishments(spark, data_dir))


def store_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stores into connected components of intersecting catchments."""
    return competition.store_networks(stores(spark, data_dir))
