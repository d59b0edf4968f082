WITH stored AS (SELECT url, count(*) AS n FROM establishments WHERE url IS NOT NULL GROUP BY url),
loads AS (
    SELECT url, count(DISTINCT load_id) AS n,
           last(epoch_us(finished_at) - epoch_us(started_at) ORDER BY started_at, load_id) AS micros
    FROM load_timings GROUP BY url)
SELECT url, coalesce(stored.n, 0) AS n_rows, coalesce(loads.n, 0) AS n_loads,
       micros / 1e6 AS seconds,
       CASE WHEN micros > 0 THEN round_even(n_rows * 1e6 / micros, 0)::BIGINT END AS rows_per_s,
       count(*) OVER () AS n_feeds
FROM stored FULL JOIN loads USING (url)
