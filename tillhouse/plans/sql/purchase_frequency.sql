SELECT customer_id, product_id, count(*) AS frequency FROM sales GROUP BY ALL
