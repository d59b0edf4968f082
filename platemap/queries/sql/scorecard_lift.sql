SELECT coalesce(site_score, 0)::INT AS grade, count(*) AS n_cells,
       count(*) FILTER (has_store) AS n_hits, n_hits / n_cells AS hit_rate,
       hit_rate / (nullif(sum(n_hits) OVER (), 0) / sum(n_cells) OVER ()) AS lift,
       sum(n_hits) OVER (ORDER BY grade DESC) / nullif(sum(n_hits) OVER (), 0) AS captured
FROM {scored_hexagons} WHERE radius = 200 GROUP BY grade
