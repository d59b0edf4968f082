SELECT cell_id, count(*)::INT AS n_low, n_low / (3 * sqrt(3) / 2 * pow(2e-1, 2)) AS low_per_km2,
       (ntile(5) OVER (ORDER BY n_low, cell_id))::INT AS bin_num
FROM {hexagon_members} WHERE radius = 200 AND ratingvalue <= 3 GROUP BY cell_id
