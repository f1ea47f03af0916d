SELECT customer_id, avg(gap) AS average_purchase_interval
FROM (
    SELECT customer_id,
           sales_day - lag(sales_day) OVER (PARTITION BY customer_id ORDER BY sales_day) AS gap
    FROM sales
)
GROUP BY ALL
