SELECT month_start, country_name, category_name, sum(net_revenue)::DOUBLE AS revenue,
       count(DISTINCT transaction_number) AS order_count, count(DISTINCT customer_id) AS customers
FROM summary_lines
GROUP BY CUBE (month_start, country_name, category_name)
HAVING count(*) > 0
