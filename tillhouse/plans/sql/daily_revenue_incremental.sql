SELECT sales_day, category_name, count(*) AS line_count,
       sum(quantity * price * (1 - discount))::VARCHAR::DOUBLE AS net_revenue
FROM current_sales JOIN products USING (product_id)
GROUP BY ALL
