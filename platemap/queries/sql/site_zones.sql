WITH RECURSIVE cells AS {promising_hexagons},
links AS (
    SELECT p.cell_id AS a, q.cell_id AS b FROM cells p, cells q
    WHERE [abs(p.cu - q.cu), abs(p.cv - q.cv)] IN ([1, 0], [0.5, 0.5])),
reached(cell_id, origin) AS (
    SELECT cell_id, cell_id FROM cells
    UNION
    SELECT b, origin FROM reached JOIN links ON a = cell_id WHERE origin < b)
SELECT zone_id, count(*) AS n_cells, sum(total_cnt)::BIGINT AS n_businesses,
       max(site_score) AS best_score, first(cell_id ORDER BY site_score DESC, cell_id) AS best_cell
FROM cells JOIN (SELECT cell_id, min(origin) AS zone_id FROM reached GROUP BY ALL) USING (cell_id)
GROUP BY zone_id
