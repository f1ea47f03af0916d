SELECT product_id, category_name,
       sum(greatest(quantity, 0))::BIGINT AS units_sold,
       -sum(least(quantity, 0))::BIGINT AS units_returned,
       (-sum(if(quantity < 0, net, 0)))::VARCHAR::DOUBLE AS refunded,
       units_returned / nullif(units_sold, 0) AS return_rate
FROM priced_lines
WHERE category_name IS NOT NULL
GROUP BY product_id, category_name
