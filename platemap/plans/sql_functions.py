"""Expose the analyses as SQL table functions for SQL-only map clients.

The function bodies are built from the same expressions as the DataFrame jobs.
"""

import math
from collections.abc import Sequence

from platemap.functions import features, shapes
from platemap.functions.businesses import DEFAULT_CHAIN, HAS_VALID_POINT, in_chain
from platemap.functions.features import FEATURE_MEASURES
from platemap.functions.geodesy import is_projectable
from platemap.functions.hexagons import FittedGrid
from platemap.functions.scorecard import (
    ABOVE_SCORE_THRESHOLD,
    JoinedScorecard,
    Scorecard,
)
from platemap.functions.spaces import SPHERE, Neighbourhood
from platemap.functions.sql import array, double, aliased, string
from platemap.functions.text import matches_prefix
from platemap.operators.containment import AREA_COLUMNS, Area
from platemap.plans import sites
from platemap.plans.catchments import BAND_DEGREES, circle_ring_expr
from platemap.plans.hotspots import requested_hotspots
from platemap.plans.search import SEARCH_RESULT_COLUMNS
from platemap.plans.viewports import ViewportRequests
from platemap.sources.warehouse import Warehouse

# Target number of businesses per salt bucket within a grid cell.
ROWS_PER_SALT = 2000

_ARGUMENTS = "view_extent STRING, radius INT"

# Bounds are constant-folded and pushed down to the scans. Edges come from the ``viewport`` CTE.
_AREA = Area(
    **shapes.wkt_bounds("view_extent"), edges="area.edges", is_box="area.is_box"
)


def register_sql_functions(
    warehouse: Warehouse,
    table_name: str,
    model: Scorecard,
    hotspot_viewports: str | Sequence[str] = (),
    chain: str = DEFAULT_CHAIN,
) -> None:
    """Register the four analyses as persistent table functions in the table's schema.

    They are ``find_businesses(prefix DEFAULT '')``, ``hex_site_scores(view_extent, radius)``,
    ``catchment_profile(view_extent, radius)`` and ``hygiene_hotspots(view_extent)``. Clustering is
    iterative and cannot run in a single statement, so ``hygiene_hotspots`` is registered only if
    ``hotspot_viewports`` is given. It serves precomputed results for those viewports, or for the
    ones last passed to ``publish_hotspots``. Use ``streaming.requests`` for any other viewport.

    Spark does not support schema-qualified table function calls, so clients must run ``USE`` first.
    """
    table = warehouse.qualified(table_name)
    hotspots_table = warehouse.qualified("published_hotspots")
    functions = [
        ("find_businesses", "prefix STRING DEFAULT ''", _search_sql(table)),
        ("hex_site_scores", _ARGUMENTS, _site_scores_sql(table, model, warehouse)),
        ("catchment_profile", _ARGUMENTS, _catchments_sql(table, chain)),
    ]
    if hotspot_viewports:
        publish_hotspots(warehouse, table_name, hotspot_viewports)
        hotspots_sql = f"SELECT * EXCEPT (viewport) FROM {hotspots_table} WHERE viewport = view_extent"
        functions.append(("hygiene_hotspots", "view_extent STRING", hotspots_sql))
    for name, arguments, body in functions:
        signature = f"{warehouse.qualified(name)}({arguments})"
        warehouse.spark.sql(
            f"CREATE OR REPLACE FUNCTION {signature} RETURNS TABLE RETURN {body}"
        )


def publish_hotspots(
    warehouse: Warehouse, table_name: str, viewports: str | Sequence[str]
) -> None:
    """Overwrite the ``published_hotspots`` table with the hotspots of each WKT ``viewport``."""
    extents = array(
        map(string, [viewports] if isinstance(viewports, str) else viewports)
    )
    viewport_log = warehouse.spark.sql(
        f"SELECT posexplode({extents}) AS (viewport_id, view_extent)"
    )
    requests = ViewportRequests(viewport_log)
    request_extents = requests.areas.selectExpr("request_id", "view_extent AS viewport")
    hotspots = requested_hotspots(warehouse.read(table_name), requests)
    viewport_hotspots = hotspots.join(request_extents, "request_id").drop("request_id")
    warehouse.publish({"published_hotspots": viewport_hotspots})


def _select_list_sql(columns: dict[str, str]) -> str:
    return ", ".join(aliased(columns))


def _totals_sql(prefix: str = "") -> str:
    return _select_list_sql(
        {
            f"{prefix}{name}": f"sum({measure})"
            for name, measure in FEATURE_MEASURES.items()
        }
    )


def _scalar_subquery_sql(column: str, query: str) -> str:
    """Build a scalar subquery, wrapped in a generator so it is not inlined at every reference."""
    return f"explode(array((SELECT {column} FROM {query}))) AS {column}"


def _viewport_sql() -> str:
    """Build a query that parses ``view_extent`` into one struct, with null fields if invalid.

    Without the ``range``, Spark would inline the query and reparse the WKT for every row.
    """
    return f"""
        SELECT struct(*) AS area FROM (
            SELECT {_select_list_sql(AREA_COLUMNS)}
            FROM (SELECT get({shapes.usable_polygons("view_extent")}, 0) AS polygons
                  FROM range(0, 1, 1, 1)))"""


def _search_sql(table: str) -> str:
    return f"""
        SELECT {", ".join(SEARCH_RESULT_COLUMNS)} FROM {table}
        WHERE {HAS_VALID_POINT} AND {matches_prefix("businessname", "prefix")}
        ORDER BY longitude, id"""


def _site_scores_sql(table: str, model: Scorecard, warehouse: Warehouse) -> str:
    from_clause = "busy"
    if isinstance(model, JoinedScorecard):
        warehouse.publish({"site_model": model.lookup})
        from_clause += f" JOIN {warehouse.qualified('site_model')} ON {model.same_lane}"
    bbox = sites.grid_bounding_box(_AREA)
    grid = FittedGrid.spanning("grid.x0", "grid.x1", "grid.y0", "grid.across")
    return f"""
        WITH viewport AS ({_viewport_sql()}),
        businesses AS (
            SELECT * FROM (SELECT *, view_extent, radius FROM {table})
            WHERE radius > 0 AND {HAS_VALID_POINT} AND {is_projectable()} AND {bbox.box_holds()}
                AND (SELECT area.edges IS NOT NULL FROM viewport)),
        extent AS (
            SELECT struct({_select_list_sql(sites.PROJECTED_EXTENT)},
                          max({sites.grid_column_count_expr(bbox, "radius")}) AS across) AS grid
            FROM businesses),
        binned AS (
            SELECT *, {_select_list_sql(grid.cell_columns())}
            FROM (SELECT *, {_scalar_subquery_sql("grid", "extent")} FROM businesses)),
        cells AS (
            SELECT radius, cell_row, cell_col, {_totals_sql()} FROM binned GROUP BY ALL),
        busy AS (
            SELECT radius, cell_row, cell_col, {_select_list_sql(sites.model_input_exprs("radius"))}
            FROM cells WHERE {sites.BUSY_CELL_CONDITION}),
        scored AS (
            SELECT *, {model.raw_score()} AS raw_score
            FROM (SELECT *, {_select_list_sql(model.pieces())}, {_scalar_subquery_sql("grid", "extent")}
                  FROM {from_clause}))
        SELECT {_select_list_sql(sites.site_layer_exprs(grid, "radius"))} FROM scored WHERE {ABOVE_SCORE_THRESHOLD}"""


def _catchments_sql(table: str, chain: str) -> str:
    """Build the catchment query, with one scan each for ``stores``, ``counted`` and ``places``.

    ``counted`` provides both cell row counts and join probes: each business is counted in its own
    cell, and chain stores also emit their position to every cell within their search radius.
    """
    neighbourhood = Neighbourhood(
        SPHERE, math.inf, own_distance="radius", band=BAND_DEGREES
    )
    cell_size = double(neighbourhood.cell_side())
    target_cells = f"IF(of_chain, {SPHERE.cells_around(cell_size)}, array(cell))"
    totals_excluding_self = {
        name: f"other_{name} - {measure}" for name, measure in FEATURE_MEASURES.items()
    }
    return f"""
        WITH viewport AS ({_viewport_sql()}),
        located AS (SELECT *, view_extent, radius FROM {table} WHERE {HAS_VALID_POINT}),
        nearby AS (
            SELECT *, {SPHERE.cell(cell_size)} AS cell, {in_chain(chain)} AS of_chain
            FROM located WHERE radius >= 0 AND {neighbourhood.around(*_AREA.bounds())}),
        stores AS (
            SELECT * FROM (SELECT *, {_scalar_subquery_sql("area", "viewport")} FROM nearby)
            WHERE of_chain AND {_AREA.holds()}),
        counted AS (
            SELECT reached AS cell, IF(of_chain, longitude, NULL) AS longitude,
                   IF(of_chain, latitude, NULL) AS latitude, count_if(reached = cell) AS n_rows
            FROM (SELECT *, explode({target_cells}) AS reached FROM nearby) GROUP BY ALL),
        sized AS (
            SELECT *, int(ceil(sum(n_rows) OVER (PARTITION BY cell) / {ROWS_PER_SALT})) AS salts
            FROM (SELECT *, view_extent, radius FROM counted)),
        probes AS (
            SELECT * FROM (SELECT *, {_scalar_subquery_sql("area", "viewport")} FROM sized)
            WHERE salts > 0 AND {_AREA.holds()}),
        visited AS (SELECT DISTINCT cell, salts FROM probes),
        visits AS (
            SELECT *, {_select_list_sql(SPHERE.axes())}, explode(sequence(0, salts - 1)) AS salt FROM probes),
        places AS (
            SELECT longitude AS other_longitude, latitude AS other_latitude, cell,
                   pmod(hash(longitude, latitude), salts) AS salt, {_totals_sql("other_")}
            FROM nearby JOIN visited USING (cell) GROUP BY longitude, latitude, cell, salts),
        around AS (
            SELECT longitude, latitude, {_select_list_sql({f"other_{n}": f"sum(other_{n})" for n in FEATURE_MEASURES})}
            FROM visits JOIN (SELECT *, {_select_list_sql(SPHERE.axes("other_"))} FROM places)
                USING (cell, salt)
            WHERE {neighbourhood.holds()} GROUP BY longitude, latitude),
        catchments AS (
            SELECT id, longitude, latitude, radius, {_select_list_sql(totals_excluding_self)}
            FROM stores JOIN around USING (longitude, latitude))
        SELECT id, {_select_list_sql(features.count_features())}, {shapes.ring_wkt(circle_ring_expr("radius"))} AS shape
        FROM catchments WHERE total_cnt > 0"""
