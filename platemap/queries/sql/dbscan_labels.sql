WITH RECURSIVE points AS (
    SELECT 0 AS run, *, 225e-5 AS eps, 20 AS min_pts FROM {low_rated_in_country}),
{flat_neighbours()},
{cluster_labels()}
SELECT id, cluster_id, role FROM labels
