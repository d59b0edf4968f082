-- The busy hexagons of each zoom level with their features, score and centre.
WITH counted AS (
    SELECT radius, cell_id, cu, cv, bool_or(is_chain) AS has_store,
           degrees((x0 + cu * w) / 6378137) AS centre_lon,
           degrees(2 * atan(exp((y0 + cv * w * sqrt(3)) / 6378137)) - pi() / 2) AS centre_lat,
           3 * sqrt(3) / 2 * pow(radius / 1000, 2) AS km2,
           {features()}
    FROM {hexagon_members} GROUP BY ALL HAVING total_cnt > 5),
{scored_by(radius, cell_id)}
