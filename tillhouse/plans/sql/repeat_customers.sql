SELECT s.total_orders > 1 AS is_repeat_customer, count(*) AS customers,
       sum(s.total_orders)::BIGINT AS total_orders, sum(total_net)::VARCHAR::DOUBLE AS total_spent
FROM customer_sums s
GROUP BY ALL
