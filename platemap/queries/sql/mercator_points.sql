SELECT id, round(6378137 * radians(longitude), 6) AS x_m,
       round(6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)), 6) AS y_m, 3857 AS srid,
       round(longitude, 9) AS back_lon, round(latitude, 9) AS back_lat
FROM {located} WHERE abs(latitude) < 90
