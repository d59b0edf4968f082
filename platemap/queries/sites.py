"""Site scoring on the country's hexagon grid."""

from pyspark.sql import DataFrame, SparkSession

from platemap.checkpoints import new_checkpoint_path
from platemap.functions.hexagons import CELL_COLUMNS
from platemap.plans import site_choice, sites
from platemap.plans.catchments import CATCHMENT_RADIUS_M
from platemap.queries.catchments import catchment_profile
from platemap.queries.common import (
    COUNTRY,
    read_establishments,
    load_site_model,
    stores,
)
from platemap.sources.exports import write_layer


def hex_site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the country's hex cells and return the candidate sites."""
    establishments_df = read_establishments(spark, data_dir)
    model = load_site_model(spark, data_dir)
    return sites.hex_site_scores(establishments_df, COUNTRY, sites.SITE_RADIUS_M, model)


def hex_cell_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each business to a hex cell."""
    return (
        _build_site_grid(spark, data_dir)
        .assigned()
        .select("id", "cell_id", *CELL_COLUMNS)
    )


def hex_cell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute site model features for each hex cell with more than five businesses."""
    return sites.hex_cell_features(_build_site_grid(spark, data_dir))


def hex_cell_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygon of each non-empty hex cell."""
    return sites.hex_cell_shapes(_build_site_grid(spark, data_dir))


def scorecard_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each hex cell's score by scorecard term."""
    return sites.scorecard_terms(
        _build_site_grid(spark, data_dir), load_site_model(spark, data_dir)
    )


def scorecard_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of hex cells in each grade that already contain a store."""
    return sites.scorecard_lift(
        _build_site_grid(spark, data_dir), load_site_model(spark, data_dir)
    )


def hex_zoom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write scored hex cells at four resolutions, partitioned by radius, and read them back."""
    levels_df = sites.hex_zoom_levels(
        _build_site_grid(spark, data_dir), load_site_model(spark, data_dir)
    )
    return write_layer(levels_df, new_checkpoint_path(spark, "zoom-levels"), "radius")


def cell_density_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin the hex cells containing low-rated businesses into density quintiles."""
    return sites.cell_density_classes(_build_site_grid(spark, data_dir))


def approx_density_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate legend breaks for each hex cell density metric."""
    return sites.approx_density_breaks(_build_site_grid(spark, data_dir))


def store_site_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each existing store's catchment with the site model."""
    profiles_df = catchment_profile(spark, data_dir)
    return sites.store_site_scores(
        profiles_df, CATCHMENT_RADIUS_M, load_site_model(spark, data_dir)
    )


def top_unserved_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-scoring hex cells with no store nearby."""
    return site_choice.top_unserved_sites(
        _get_promising_cells(spark, data_dir), stores(spark, data_dir)
    )


def site_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent candidate hex cells into zones."""
    return site_choice.site_zones(_get_promising_cells(spark, data_dir))


def spaced_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select candidate hex cells by score, keeping them more than 500 metres apart."""
    return site_choice.spaced_site_selection(_get_promising_cells(spark, data_dir))


def _build_site_grid(spark: SparkSession, data_dir: str) -> sites.SiteGrid:
    return sites.SiteGrid(read_establishments(spark, data_dir), COUNTRY)


def _get_promising_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return _build_site_grid(spark, data_dir).promising_cells(
        load_site_model(spark, data_dir)
    )
