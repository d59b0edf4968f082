SELECT viewport_id,
       {features()},
       CASE WHEN area_km2 > 0 THEN nb_lt_3 / area_km2 END AS low_per_km2
FROM {viewport_envelopes}
LEFT JOIN {businesses_in_viewports} USING (viewport_id) LEFT JOIN establishments USING (id)
WHERE usable GROUP BY viewport_id, area_km2
