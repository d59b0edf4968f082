-- The businesses on the country's grid at each zoom level.
WITH projected AS (
    SELECT *, 6378137 * radians(longitude) AS x,
           6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) AS y
    FROM {located} WHERE longitude BETWEEN -20 AND 20.5 AND latitude BETWEEN 37 AND 65.5),
scaled AS (
    SELECT *, if(x1 > x0, (x1 - x0) / n, 1) AS w,
           if(x = x1 AND x1 > x0, n, (x - x0) / w) AS u, (y - y0) / (w * sqrt(3)) AS v
    FROM projected, (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0 FROM projected),
         (VALUES (100, 15845), (200, 7922), (400, 3961), (800, 1980)) levels(radius, n))
SELECT *,
       {nearest_centre()},
       cell_row * (n + 1) + cell_col + 1 AS cell_id
FROM scaled
