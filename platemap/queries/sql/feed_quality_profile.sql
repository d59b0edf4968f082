SELECT url, count(*) AS n_rows,
       count(*) FILTER (placed AND pt IS NOT NULL) AS n_located,
       count(*) FILTER (placed AND pt IS NULL) AS n_awaiting_point,
       count(*) FILTER (placed IS NOT TRUE) AS n_no_position,
       count(*) FILTER (ratingvalue IS NULL) AS n_unrated,
       count(*) FILTER (scoreh IS NULL OR scores IS NULL OR scorem IS NULL) AS n_incomplete_scores,
       count(*) FILTER (coalesce(replace(businessname, ' ', ''), '') = '') AS n_blank_names,
       n_located / n_rows AS located_share
FROM (SELECT *, abs(longitude) <= 180 AND abs(latitude) <= 90 AS placed FROM establishments)
GROUP BY url
