-- Continues a WITH clause: scores the features in `counted`, whose key is $1.
inputs AS (
    SELECT COLUMNS(lambda name: name NOT LIKE 'nb%'), floor(COLUMNS('^nb_') / km2),
           avg_rating_bar AS avg_bar
    FROM counted),
terms AS (
    SELECT $1, feature,
           first(slope * coalesce(x, 0) + intercept ORDER BY seq, segment_id) AS term
    FROM inputs UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS('^nb_|^avg_bar')))
    JOIN model_segments USING (feature)
    WHERE {piece_matches()}
    GROUP BY ALL)
SELECT *, CASE WHEN raw_score > 1e-1 THEN floor(least(raw_score + 2e-1, 92e-2) * 10) END site_score
FROM inputs
JOIN (SELECT $1, coalesce(sum(term), 0) AS raw_score
      FROM inputs LEFT JOIN terms USING ($1) GROUP BY ALL)
    USING ($1)
