SELECT sales_person_id, employee_name, city, country,
       count(DISTINCT transaction_number) AS total_sales, sum(net)::VARCHAR::DOUBLE AS total_sale_rev,
       min(sales_date) AS first_sale_date, max(sales_date) AS last_sale_date,
       count(DISTINCT transaction_number) > 1 AS is_repeat_employee
FROM staffed_lines
GROUP BY ALL
