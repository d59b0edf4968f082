-- An edge bounds an outline if the disc on its right is empty and the one on its left is not.
WITH members AS (
    SELECT DISTINCT cluster_id, x, y
    FROM {dbscan_labels} JOIN {low_rated_in_country} USING (id) WHERE cluster_id > 0),
pairs AS (
    SELECT p.cluster_id, p.x AS x1, p.y AS y1, q.x AS x2, q.y AS y2,
           q.x - p.x AS dx, q.y - p.y AS dy
    FROM members p JOIN members q USING (cluster_id)
    WHERE dx * dx + dy * dy > 0 AND dx * dx + dy * dy <= pow(45e-4, 2)),
exposed AS (
    SELECT cluster_id, x1, y1, e.x2, e.y2
    FROM (SELECT *, sqrt(greatest(pow(225e-5, 2) / (dx * dx + dy * dy) - 0.25, 0)) AS h
          FROM pairs) e
    JOIN pairs r USING (cluster_id, x1, y1)
    GROUP BY ALL
    HAVING bool_and(r.dx * (r.dx - e.dx) + r.dy * (r.dy - e.dy)
                    >= 2 * h * (r.dx * e.dy - r.dy * e.dx)))
SELECT * FROM exposed EXCEPT SELECT cluster_id, x2, y2, x1, y1 FROM exposed
