WITH RECURSIVE points AS (
    SELECT viewport_id AS run, id, longitude AS x, latitude AS y, 225e-5 AS eps, 20 AS min_pts
    FROM {businesses_in_viewports} JOIN establishments USING (id) WHERE ratingvalue <= 3),
{flat_neighbours()},
{cluster_labels()}
SELECT run AS viewport_id, cluster_id AS id, count(*)::INT AS cnt
FROM labels WHERE cluster_id > 0 GROUP BY run, cluster_id
