-- The edges of the usable viewports.
WITH tidy AS (
    SELECT viewport_id, radius,
           regexp_replace(trim(regexp_replace(upper(view_extent), '\s+', ' ', 'g')),
                          ' ?([(),]) ?', '\1', 'g') AS wkt,
           regexp_replace(regexp_replace(wkt, '[+-]?(\d+\.?\d*|\.\d+)(E[+-]?\d+)?', 'n', 'g'),
                          '\(n n(,n n){3,}\)', 'r', 'g') AS outline
    FROM viewports WHERE length(view_extent) <= 400),
parts AS (
    SELECT *, unnest(string_split(wkt, ')),')) AS part_text,
           generate_subscripts(string_split(wkt, ')),'), 1) AS part
    FROM tidy
    WHERE regexp_full_match(outline, 'POLYGON\(r(,r)*\)|MULTIPOLYGON\(\(r(,r)*\)(,\(r(,r)*\))*\)')),
rings AS (
    SELECT *, unnest(regexp_extract_all(part_text, '\(([^()]+)', 1)) AS ring_text,
           generate_subscripts(regexp_extract_all(part_text, '\(([^()]+)', 1), 1) AS ring
    FROM parts),
vertices AS (
    SELECT viewport_id, radius, part, ring, nth,
           split_part(vertex, ' ', 1)::DOUBLE AS x1, split_part(vertex, ' ', 2)::DOUBLE AS y1
    FROM (SELECT *, unnest(string_split(ring_text, ',')) AS vertex,
                 generate_subscripts(string_split(ring_text, ','), 1) AS nth FROM rings)),
faulty AS (
    SELECT viewport_id FROM vertices GROUP BY viewport_id, part, ring
    HAVING arg_min([x1, y1], nth) <> arg_max([x1, y1], nth)
        OR max(abs(x1)) > 180 OR max(abs(y1)) > 90)
SELECT *, lead(x1) OVER along AS x2, lead(y1) OVER along AS y2
FROM vertices ANTI JOIN faulty USING (viewport_id)
WINDOW along AS (PARTITION BY viewport_id, part, ring ORDER BY nth)
QUALIFY x2 IS NOT NULL
