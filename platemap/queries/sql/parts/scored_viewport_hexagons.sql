-- The busy hexagons of each viewport's own grid, with their features and score.
WITH binned AS (
    SELECT *, sqrt(3) * radius / cos(radians((ymin + ymax) / 2)) AS w,
           (6378137 * radians(longitude) - 6378137 * radians(xmin)) / w AS u,
           (6378137 * ln(tan(pi() / 4 + radians(latitude) / 2))
            - 6378137 * ln(tan(pi() / 4 + radians(ymin) / 2))) / (w * sqrt(3)) AS v,
           {nearest_centre()}
    FROM {viewport_bounds}
    JOIN {located} ON longitude BETWEEN xmin AND xmax AND latitude BETWEEN ymin AND ymax
    WHERE radius > 0 AND ymin > -90 AND ymax < 90),
counted AS (
    SELECT viewport_id, cell_row, cell_col, 3 * sqrt(3) / 2 * pow(radius / 1000, 2) AS km2,
           {features()}
    FROM binned GROUP BY ALL HAVING total_cnt > 5),
{scored_by(viewport_id, cell_row, cell_col)}
