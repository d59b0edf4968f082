WITH corners AS (
    SELECT id, k, longitude + degrees(200 * cos(k * pi() / 16) / 6378137) AS x,
           degrees(atan(sinh(asinh(tan(radians(latitude))) + 200 * sin(k * pi() / 16) / 6378137))) y
    FROM {located}, range(32) steps(k) WHERE is_chain AND abs(latitude) < 90)
SELECT id, min(x1) AS xmin, max(x1) AS xmax, min(y1) AS ymin, max(y1) AS ymax,
       abs(sum({edge_km2()})) AS area_km2
FROM corners a(id, k, x1, y1) JOIN corners b(id, k, x2, y2) USING (id)
WHERE b.k = (a.k + 1) % 32 GROUP BY id
