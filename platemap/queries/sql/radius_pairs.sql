SELECT store_id, id, distance_m FROM {store_neighbours} WHERE distance_m <= 500
