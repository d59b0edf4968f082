"""Business name search and point layer queries."""

from pyspark.sql import DataFrame, SparkSession

from platemap.checkpoints import new_checkpoint_path
from platemap.plans import points, search
from platemap.queries.common import read_establishments
from platemap.sources.inputs import read_input


def find_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find geocoded businesses whose name starts with "tavo", sorted west to east."""
    return search.find_businesses(read_establishments(spark, data_dir), "tavo")


def export_business_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all named, geocoded businesses as a point layer and read it back."""
    return search.export_business_layer(
        read_establishments(spark, data_dir), new_checkpoint_path(spark, "layer")
    )


def batch_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the matches for each logged name search."""
    searches_df = read_input(spark, data_dir, "name_searches")
    return search.batch_name_search(read_establishments(spark, data_dir), searches_df)


def frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common business names, with their outlets and feeds."""
    return search.frequent_names(read_establishments(spark, data_dir))


def mercator_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each geocoded business to Web Mercator metres and back to degrees."""
    return points.mercator_points(read_establishments(spark, data_dir))


def map_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten businesses per map tile, each with a weight."""
    return points.map_point_sample(read_establishments(spark, data_dir))
