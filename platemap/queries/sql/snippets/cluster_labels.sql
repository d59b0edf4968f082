-- Continues a WITH clause: `labels` for the `points` of each run, given who is `near`.
cores AS (SELECT run, a FROM near GROUP BY run, a, min_pts HAVING count(*) >= min_pts),
links AS (SELECT run, a, b FROM near SEMI JOIN cores USING (run, a)),
reached(run, id, origin) AS (
    SELECT run, b, b FROM links GROUP BY run, b HAVING min(a) = b
    UNION
    SELECT run, b, origin FROM reached JOIN links USING (run) WHERE a = id),
labels AS (
    SELECT run, id,
           if(first_core IS NULL, 0, dense_rank() OVER (PARTITION BY run ORDER BY first_core))
               AS cluster_id,
           CASE WHEN (run, id) IN (SELECT (run, a) FROM cores) THEN 'core'
                WHEN first_core IS NULL THEN 'noise' ELSE 'border' END AS role
    FROM points
    LEFT JOIN (SELECT run, id, min(origin) AS first_core FROM reached GROUP BY ALL) USING (run, id))
