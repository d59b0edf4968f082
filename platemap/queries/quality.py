"""Data quality and load audit reports."""

from pyspark.sql import DataFrame, SparkSession

from platemap.plans import quality
from platemap.queries.common import read_establishments
from platemap.sources.inputs import read_input
from platemap.sources.warehouse import Warehouse


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing points, ratings, scores and names for each feed."""
    return quality.feed_quality_profile(read_establishments(spark, data_dir))


def misplaced_geocodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find businesses that are spatial outliers within their feed."""
    return quality.misplaced_geocodes(read_establishments(spark, data_dir))


def shared_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find coordinates shared by five or more businesses."""
    return quality.shared_positions(read_establishments(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each feed's row count with the timing of its latest load."""
    timings_df = read_input(spark, data_dir, "load_timings")
    warehouse = Warehouse.scratch(spark)
    warehouse.publish(
        {
            "load_audit": quality.load_audit(
                read_establishments(spark, data_dir), timings_df
            )
        }
    )
    return warehouse.read("load_audit")


def inspection_strictness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feed's ratings and penalties with the expected values for its business types."""
    return quality.inspection_strictness(read_establishments(spark, data_dir))
