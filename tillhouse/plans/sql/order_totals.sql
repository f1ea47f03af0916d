SELECT transaction_number, customer_id, min(sales_date) AS ordered_at, count(*) AS line_count,
       count(DISTINCT product_id) AS products, sum(quantity)::BIGINT AS units,
       sum(net)::VARCHAR::DOUBLE AS order_value
FROM priced_lines
WHERE transaction_number IS NOT NULL
GROUP BY ALL
