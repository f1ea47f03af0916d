SELECT * EXCLUDE (city_id) FROM customers
