SELECT (dayofweek(sales_date) + 1)::INT AS sales_weekday, hour(sales_date)::INT AS sales_hour,
       count(DISTINCT transaction_number) AS order_count, count(DISTINCT sales_person_id) AS employees,
       sum(net_revenue)::DOUBLE AS revenue
FROM summary_lines
GROUP BY ALL
