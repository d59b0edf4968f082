SELECT * RENAME (store_id AS id) FROM (
    SELECT viewport_id, store_id,
           {features()}
    FROM {businesses_in_viewports} inside(viewport_id, store_id)
    JOIN viewports USING (viewport_id) JOIN {store_neighbours} USING (store_id)
    WHERE in_band AND distance_m <= radius GROUP BY ALL)
