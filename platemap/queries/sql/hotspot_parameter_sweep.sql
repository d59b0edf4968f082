WITH RECURSIVE settings AS (
    SELECT eps_microdeg * 100 + min_pts AS run, *
    FROM (VALUES (1500), (2250), (3000)) e(eps_microdeg), (VALUES (10), (20), (40)) m(min_pts)),
points AS (SELECT *, eps_microdeg / 1e6 AS eps FROM {low_rated_in_country}, settings),
{flat_neighbours()},
{cluster_labels()}
SELECT eps_microdeg, min_pts, coalesce(max(cluster_id), 0) AS n_clusters,
       count(*) FILTER (role = 'core') AS n_core, count(*) FILTER (role = 'border') AS n_border,
       count(*) FILTER (role = 'noise') AS n_noise,
       coalesce(max(members) FILTER (cluster_id > 0), 0) AS largest
FROM settings
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY run, cluster_id) AS members FROM labels)
    USING (run)
GROUP BY ALL
