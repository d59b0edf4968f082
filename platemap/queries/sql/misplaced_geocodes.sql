WITH centred AS (
    SELECT *, median(longitude) OVER feed AS x, median(latitude) OVER feed AS y
    FROM {located} WHERE url IS NOT NULL WINDOW feed AS (PARTITION BY url)),
measured AS (
    SELECT id, url, longitude, latitude,
           {ground_distance(x; y; longitude; latitude)} AS distance_m
    FROM centred)
SELECT *, median(distance_m) OVER (PARTITION BY url) AS median_m FROM measured
QUALIFY distance_m > 5000 AND distance_m > 20 * median_m
