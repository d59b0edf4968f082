SELECT * RENAME (anchor_id AS id) FROM (
    SELECT anchor_id, anchors.is_chain,
           {features()}
    FROM (SELECT id AS anchor_id, is_chain FROM {located}) anchors
    LEFT JOIN {close_neighbours} USING (anchor_id) GROUP BY ALL)
