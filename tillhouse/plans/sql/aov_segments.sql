SELECT CASE WHEN average_order_value >= 30 THEN 4
            WHEN average_order_value >= 20 THEN 3
            WHEN average_order_value >= 15 THEN 2
            WHEN average_order_value >= 10 THEN 1
            WHEN average_order_value < 10 THEN 0 END AS band,
       count(*) AS customers
FROM customer_mart
GROUP BY ALL
