SELECT * EXCLUDE (scaled_spent, scaled_discount_rate) FROM customer_mart
