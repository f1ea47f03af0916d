SELECT customer_id, category_name, purchase_count FROM favourites
