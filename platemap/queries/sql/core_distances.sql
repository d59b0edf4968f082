WITH distances AS (
    SELECT p.id, sqrt(pow(p.x - q.x, 2) + pow(p.y - q.y, 2)) AS d
    FROM {low_rated_in_country} p
    JOIN {low_rated_in_country} q ON q.y BETWEEN p.y - 1e-2 AND p.y + 1e-2)
SELECT id, min(d, 20)[20] AS core_distance FROM distances WHERE d <= 9e-3 GROUP BY id
