SELECT store_id, id FROM {store_neighbours} WHERE in_band
