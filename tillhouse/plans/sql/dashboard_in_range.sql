SELECT tile,
       row_number() OVER (
           PARTITION BY tile
           ORDER BY sum(if(tile = 'product', quantity, net_revenue)) DESC, label NULLS LAST
       )::INT AS position,
       label, sum(quantity)::BIGINT AS units, sum(net_revenue)::DOUBLE AS revenue
FROM (
    SELECT *, unnest(['customer', 'employee', 'city', 'product', 'category']) AS tile,
           unnest([customer, employee, city_name || ', ' || country_name, product_name,
                   category_name]) AS label
    FROM summary_lines
    WHERE sales_day BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
)
GROUP BY tile, label
QUALIFY position <= 10
