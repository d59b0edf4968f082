-- Delivered records, typed, with the first row rule that they break.
WITH typed AS (
    SELECT record_id, url, fetched_at, landed_at, businessname, businesstype,
           {integer_or_null(fhrsid; BIGINT)} AS id,
           {integer_or_null(r.ratingvalue; SMALLINT)} AS ratingvalue,
           CASE WHEN r.scores.structural IS NOT NULL
                THEN {integer_or_null(r.scores.hygiene; SMALLINT)} END AS scoreh,
           {integer_or_null(r.scores.structural; SMALLINT)} AS scores,
           CASE WHEN r.scores.structural IS NOT NULL
                THEN {integer_or_null(r.scores.confidenceinmanagement; SMALLINT)} END AS scorem,
           geocode.longitude IS NOT NULL AS geocoded,
           try_cast(regexp_extract(geocode.longitude, decimal_form, 1) AS DOUBLE) AS longitude,
           CASE WHEN geocode.longitude IS NOT NULL
                THEN try_cast(regexp_extract(geocode.latitude, decimal_form, 1) AS DOUBLE)
           END AS latitude
    FROM (SELECT DISTINCT *, '^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)\s*$' AS decimal_form
          FROM feed_records) r)
SELECT *,
       CASE WHEN id IS NULL THEN 'null_id'
            WHEN length(businessname) > 180 OR length(businesstype) > 180 OR length(url) > 512
                THEN 'too_long'
            WHEN geocoded AND (longitude IS NULL OR latitude IS NULL) THEN 'bad_coordinate'
            WHEN abs(longitude) > 180 OR abs(latitude) > 90 THEN 'out_of_bounds'
       END AS violation
FROM typed
