SELECT store_id,
       (row_number() OVER (PARTITION BY store_id ORDER BY round(distance_m, 3), id))::INT AS place,
       id AS rival_id, ratingvalue, distance_m
FROM {store_neighbours}
WHERE NOT is_chain AND businesstype = 'Takeaway/sandwich shop'
QUALIFY place <= 5
