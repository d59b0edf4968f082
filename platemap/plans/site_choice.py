"""Select candidate store locations from high-scoring hexagons."""

from pyspark.sql import DataFrame

from platemap.checkpoints import materialize
from platemap.functions.businesses import COORDINATE_COLUMNS
from platemap.functions.hexagons import CELL_COLUMNS
from platemap.functions.spaces import SPHERE, Neighbourhood
from platemap.functions.sql import exprs
from platemap.operators.graphs import blocked_nodes, connected_components
from platemap.operators.neighbours import (
    aggregate_by_position,
    sum_neighbour_measures,
    pairs_within,
)

# Highest score first, then lowest id. Rounding prevents floating-point error from breaking ties.
_PRECEDENCE_EXPR = "struct(-round(raw_score, 9) AS shortfall, cell_id) AS precedence"
_CENTRE_COORDINATES = ("centre_lon AS longitude", "centre_lat AS latitude")


def top_unserved_sites(
    cells: DataFrame, stores: DataFrame, limit: int = 100, service_radius_m: float = 200
) -> DataFrame:
    """Return the top-scoring cells with no store within ``service_radius_m`` of their centre."""
    output_columns = ["cell_id", "raw_score", "site_score", "centre_lon", "centre_lat"]
    cells = materialize(cells.selectExpr(*output_columns, _PRECEDENCE_EXPR))
    centres = cells.selectExpr("cell_id", *_CENTRE_COORDINATES)
    served_cells = sum_neighbour_measures(
        centres,
        aggregate_by_position(stores),
        Neighbourhood(SPHERE, service_radius_m),
        ["weight"],
    )
    top_cells = (
        cells.join(served_cells, "cell_id", "anti").orderBy("precedence").limit(limit)
    )
    return top_cells.selectExpr(
        "row_number() OVER (ORDER BY precedence) AS place", *output_columns
    )


def site_zones(cells: DataFrame) -> DataFrame:
    """Group candidate cells into zones: connected components of cells that share an edge."""
    cells = materialize(
        cells.select("cell_id", *CELL_COLUMNS, "n_businesses", "site_score")
    )
    forward_neighbours_expr = (
        "inline(array((cell_row + 0, cell_col + 1),"
        " (cell_row + 1, cell_col + pmod(cell_row, 2) - 1),"
        " (cell_row + 1, cell_col + pmod(cell_row, 2)))) AS (cell_row, cell_col)"
    )
    edges = cells.selectExpr(
        "cell_id AS a", "cell_id AS locality", forward_neighbours_expr
    ).join(cells.selectExpr("cell_id AS b", *CELL_COLUMNS), list(CELL_COLUMNS))
    zones = connected_components(edges).withColumnRenamed("node", "cell_id")
    return (
        cells.join(zones, "cell_id", "left")
        .groupBy(*exprs("coalesce(component, cell_id) AS zone_id"))
        .agg(
            *exprs(
                "count(*) AS n_cells",
                "sum(n_businesses) AS n_businesses",
                "max(site_score) AS best_score",
                "min_by(cell_id, struct(-site_score, cell_id)) AS best_cell",
            )
        )
    )


def spaced_site_selection(cells: DataFrame, spacing_m: float = 500) -> DataFrame:
    """Greedily select cells by score, skipping any within ``spacing_m`` of a selected cell."""
    cells = materialize(
        cells.selectExpr("cell_id", _PRECEDENCE_EXPR, *_CENTRE_COORDINATES)
    )
    neighbourhood = Neighbourhood(SPHERE, spacing_m)
    centres = cells.select("precedence", *COORDINATE_COLUMNS)
    conflicts = (
        pairs_within(centres, centres, neighbourhood)
        .filter("other_precedence < precedence")
        .selectExpr(
            "precedence.cell_id AS node",
            "other_precedence.cell_id AS rival",
            "other_precedence",
            f"{neighbourhood.locality()} AS locality",
        )
    )
    blockers = (
        conflicts.join(blocked_nodes(conflicts).toDF("rival"), "rival", "anti")
        .groupBy(*exprs("node AS cell_id"))
        .agg(*exprs("min(other_precedence).cell_id AS blocked_by"))
    )
    return cells.join(blockers, "cell_id", "left").selectExpr(
        "cell_id", "blocked_by IS NULL AS chosen", "blocked_by"
    )
