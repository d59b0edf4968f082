WITH RECURSIVE points AS (
    SELECT 0 AS run, id, longitude AS x, latitude AS y, 20 AS min_pts
    FROM {located} WHERE ratingvalue <= 3),
near AS (
    SELECT p.run, p.id AS a, q.id AS b, p.min_pts
    FROM points p JOIN points q ON q.y BETWEEN p.y - 3e-3 AND p.y + 3e-3
    WHERE {ground_distance(p.x; p.y; q.x; q.y)} <= 250),
{cluster_labels()}
SELECT cluster_id, min(id) FILTER (role = 'core') AS first_core_id,
       (count(*) FILTER (role = 'core'))::INT AS n_core, count(*)::INT AS cnt,
       min(x) AS xmin, max(x) AS xmax, min(y) AS ymin, max(y) AS ymax
FROM labels JOIN points USING (id) WHERE cluster_id > 0 GROUP BY cluster_id
