SELECT category_name, product_class, discount, count(*) AS line_count, sum(quantity)::BIGINT AS units,
       sum(quantity * price)::VARCHAR::DOUBLE AS gross_revenue,
       sum(quantity * price * discount)::VARCHAR::DOUBLE AS discount_amount,
       sum(net)::VARCHAR::DOUBLE AS net_revenue
FROM priced_lines
WHERE category_name IS NOT NULL
GROUP BY ALL
