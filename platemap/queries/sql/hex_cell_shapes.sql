WITH cells AS (
    SELECT DISTINCT cell_id, x0 + cu * w AS x, y0 + cv * w * sqrt(3) AS y, w / sqrt(3) AS r
    FROM {hexagon_members} WHERE radius = 200),
corners AS (
    SELECT cell_id, k, degrees((x + r * cos(radians(30 + 60 * k))) / 6378137) AS lon,
           degrees(atan(sinh((y + r * sin(radians(30 + 60 * k))) / 6378137))) AS lat
    FROM cells, range(6) steps(k))
SELECT cell_id, degrees(x / 6378137) AS centre_lon, degrees(atan(sinh(y / 6378137))) AS centre_lat,
       min(x1) AS xmin, max(x1) AS xmax, min(y1) AS ymin, max(y1) AS ymax,
       abs(sum({edge_km2()})) AS area_km2
FROM cells
JOIN corners a(cell_id, k, x1, y1) USING (cell_id)
JOIN corners b(cell_id, k, x2, y2) USING (cell_id)
WHERE b.k = (a.k + 1) % 6 GROUP BY ALL
