-- Continues a WITH clause: which `points` of a run are `near` in the flat plane.
near AS (
    SELECT p.run, p.id AS a, q.id AS b, p.min_pts
    FROM (SELECT *, floor(y * 100) + unnest([-1, 0, 1]) AS strip FROM points) p
    JOIN points q ON p.run = q.run AND strip = floor(q.y * 100)
    WHERE (p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y) <= p.eps * p.eps)
