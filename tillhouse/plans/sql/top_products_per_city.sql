SELECT city_id, city_name,
       row_number() OVER (PARTITION BY city_id ORDER BY sum(quantity) DESC, product_id)::INT
           AS position,
       product_id, product_name, sum(quantity)::BIGINT AS units, sum(net_revenue)::DOUBLE AS revenue
FROM summary_lines
GROUP BY city_id, city_name, product_id, product_name
QUALIFY position <= 10
