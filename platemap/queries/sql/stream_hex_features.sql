WITH binned AS (
    SELECT *, 6378137 * radians(longitude) / 560 AS u,
           6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) / (560 * sqrt(3)) AS v,
           {nearest_centre()}
    FROM {newest_records} WHERE abs(latitude) < 90),
counted AS (
    SELECT cell_row, cell_col,
           {features()}
    FROM binned GROUP BY ALL)
SELECT cell_row, cell_col, total_cnt, COLUMNS('^nb_'), avg_rating_bar AS avg_bar FROM counted
