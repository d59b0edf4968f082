"""Queries that train models on the business data. Each saves its model report as a table."""

from pyspark.sql import DataFrame, SparkSession

from platemap.plans import learning
from platemap.plans.catchments import CATCHMENT_RADIUS_M
from platemap.queries.catchments import catchment_profile, neighbourhood_features
from platemap.queries.common import read_establishments
from platemap.sources.warehouse import Warehouse


def fit_site_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a site model on the chain's stores and score every location."""
    features_df = neighbourhood_features(spark, data_dir)
    model, (scores_df, metrics_df) = learning.fit_site_scorecard(
        features_df, CATCHMENT_RADIUS_M
    )
    Warehouse.scratch(spark).publish(
        {"model_segments": model.to_table(spark), "quality": metrics_df}
    )
    return scores_df


def low_rating_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a low rating for each geocoded business."""
    predictions_df, metrics_df = learning.low_rating_risk(
        read_establishments(spark, data_dir)
    )
    Warehouse.scratch(spark).publish({"quality": metrics_df})
    return predictions_df


def catchment_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the chain's stores into four segments by catchment profile."""
    stores_df, segments_df = learning.catchment_segments(
        catchment_profile(spark, data_dir)
    )
    Warehouse.scratch(spark).publish({"segments": segments_df})
    return stores_df
