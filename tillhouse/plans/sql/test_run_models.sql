SELECT * REPLACE (discount::DOUBLE AS discount) FROM sales ORDER BY sales_id LIMIT 100
