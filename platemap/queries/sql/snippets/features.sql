-- Aggregates for the eight features and the number of businesses.
count(if(businesstype = 'Retailers - supermarkets/hypermarkets', 1, NULL))::INT
    AS nb_retail_big,
count(if(businesstype = 'Retailers - other', 1, NULL))::INT AS nb_retail_small,
count(if(businesstype = 'Pub/bar/nightclub', 1, NULL))::INT AS nb_bar,
count(if(businesstype = 'Takeaway/sandwich shop', 1, NULL))::INT AS nb_sandwich,
count(if(businesstype = 'Restaurant/Cafe/Canteen', 1, NULL))::INT AS nb_restaurant,
count(if(ratingvalue <= 3, 1, NULL))::INT AS nb_lt_3,
count(if(businesstype = 'Restaurant/Cafe/Canteen' AND ratingvalue = 5, 1, NULL))::INT
    AS nb_restaurant_5,
floor(avg(10e0 * ratingvalue) FILTER (businesstype = 'Pub/bar/nightclub')) / 10
    AS avg_rating_bar,
count(id)::INT AS total_cnt
