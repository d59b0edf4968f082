WITH sides AS (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
    FROM {viewport_bounds}
    JOIN {located} ON longitude BETWEEN xmin AND xmax AND latitude BETWEEN ymin AND ymax
    JOIN {viewport_edges} USING (viewport_id))
SELECT viewport_id, id FROM sides GROUP BY ALL
HAVING count(*) FILTER ((y1 > latitude) <> (y2 > latitude) AND (side > 0) = (y2 > y1)) % 2 = 1
   AND NOT bool_or(side = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2)
                            AND latitude BETWEEN least(y1, y2) AND greatest(y1, y2))
