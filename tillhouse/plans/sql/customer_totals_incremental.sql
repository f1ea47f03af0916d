SELECT customer_id, count(DISTINCT transaction_number) AS total_orders, sum(quantity)::BIGINT AS units,
       min(sales_day) AS first_purchase_date, max(sales_day) AS last_purchase_date,
       count(DISTINCT transaction_number) > 1 AS is_repeat_customer
FROM current_sales
GROUP BY ALL
