SELECT sales_id, customer_id, sales_day,
       lag(sales_day) OVER (PARTITION BY customer_id ORDER BY sales_day, sales_id)
           AS previous_purchase_date,
       (sales_day - previous_purchase_date)::INT AS gap_days
FROM sales
