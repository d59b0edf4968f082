WITH RECURSIVE points AS (
    SELECT run, id, longitude AS x, latitude AS y, 225e-5 AS eps, 20 AS min_pts
    FROM (SELECT 'old' AS run, * FROM {stored_rows}
          UNION ALL BY NAME SELECT 'new' AS run, * FROM {upsert_records})
    WHERE pt_x IS NOT NULL AND ratingvalue <= 3
      AND x > -19.5 AND x < 20.5 AND y > 37.5 AND y < 65.5),
{flat_neighbours()},
{cluster_labels()}
SELECT old_cluster, new_cluster, count(*) AS n_businesses
FROM (SELECT max(if(run = 'old', cluster_id, 0)) AS old_cluster,
             max(if(run = 'new', cluster_id, 0)) AS new_cluster
      FROM labels WHERE cluster_id > 0 GROUP BY id)
GROUP BY ALL
