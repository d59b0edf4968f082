SELECT * RENAME (store_id AS id) FROM (
    SELECT store_id,
           {features()}
    FROM {store_neighbours}
    WHERE in_band AND distance_m <= 200
      AND store_x > -19.5 AND store_x < 20.5 AND store_y > 37.5 AND store_y < 65.5
    GROUP BY store_id)
