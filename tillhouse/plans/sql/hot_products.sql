SELECT row_number() OVER (ORDER BY sum(quantity) DESC, product_name NULLS LAST)::INT AS position,
       product_name, sum(quantity)::BIGINT AS units, sum(net_revenue)::DOUBLE AS revenue
FROM summary_lines
GROUP BY product_name
QUALIFY position <= 10
