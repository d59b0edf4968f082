"""Point layers for the map: projected coordinates and a stratified sample for low zoom levels."""

from pyspark.sql import DataFrame

from platemap.functions import geodesy
from platemap.functions.businesses import HAS_VALID_POINT
from platemap.functions.sql import exprs


def mercator_points(establishments: DataFrame) -> DataFrame:
    """Project geocoded businesses to Web Mercator metres, with the inverse projection in degrees."""
    x, y = geodesy.mercator_x(), geodesy.mercator_y()
    return establishments.filter(
        f"{HAS_VALID_POINT} AND {geodesy.is_projectable()}"
    ).selectExpr(
        "id",
        f"round({x}, 6) AS x_m",
        f"round({y}, 6) AS y_m",
        f"{geodesy.MERCATOR_SRID} AS srid",
        f"round({geodesy.mercator_x_to_longitude(x)}, 9) AS back_lon",
        f"round({geodesy.mercator_y_to_latitude(y)}, 9) AS back_lat",
    )


def map_point_sample(
    establishments: DataFrame, max_per_tile: int = 10, tiles_per_degree: int = 100
) -> DataFrame:
    """Sample up to ``max_per_tile`` businesses per tile, with weights that sum to the tile's count.

    Sampling uses a hash of the id, so it is deterministic. Spark also applies the limit before
    the shuffle, so a dense tile does not send all its rows to one task.
    """
    tile_cols = ["tile_x", "tile_y"]
    tiled = establishments.filter(HAS_VALID_POINT).selectExpr(
        "id",
        f"int(floor(longitude * {tiles_per_degree})) AS tile_x",
        f"int(floor(latitude * {tiles_per_degree})) AS tile_y",
    )
    rank_expr = "row_number() OVER (PARTITION BY tile_x, tile_y ORDER BY xxhash64(id), id) AS draw"
    sampled = tiled.selectExpr("*", rank_expr).filter(f"draw <= {max_per_tile}")
    tile_counts = tiled.groupBy(*tile_cols).agg(*exprs("count(*) AS n"))
    return sampled.join(tile_counts, tile_cols).selectExpr(
        "id", *tile_cols, f"n / least(n, {max_per_tile}) AS weight"
    )
