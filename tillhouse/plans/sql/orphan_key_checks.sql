WITH uses (table_name, column_name, row_id, value, known) AS (
    SELECT 'raw_sales', 'customer_id', sales_id, customer_id,
           customer_id IN (SELECT customer_id FROM raw_customers) FROM raw_sales
    UNION SELECT 'raw_sales', 'sales_person_id', sales_id, sales_person_id,
           sales_person_id IN (SELECT employee_id FROM raw_employees) FROM raw_sales
    UNION SELECT 'raw_sales', 'product_id', sales_id, product_id,
           product_id IN (SELECT product_id FROM raw_products) FROM raw_sales
    UNION SELECT 'raw_customers', 'city_id', customer_id, city_id,
           city_id IN (SELECT city_id FROM cities) FROM raw_customers
    UNION SELECT 'raw_employees', 'city_id', employee_id, city_id,
           city_id IN (SELECT city_id FROM cities) FROM raw_employees
    UNION SELECT 'raw_products', 'category_id', product_id, category_id,
           category_id IN (SELECT category_id FROM categories) FROM raw_products
    UNION SELECT 'cities', 'country_id', city_id, country_id,
           country_id IN (SELECT country_id FROM countries) FROM cities
),
checks (table_name, column_name) AS (
    VALUES ('raw_sales', 'customer_id'), ('raw_sales', 'sales_person_id'),
           ('raw_sales', 'product_id'), ('raw_customers', 'city_id'), ('raw_employees', 'city_id'),
           ('raw_products', 'category_id'), ('cities', 'country_id')
)
SELECT table_name, column_name, count(row_id) AS checked_rows,
       count(row_id) - count(value) AS null_rows,
       count(value) FILTER (NOT known) AS orphan_rows,
       count(DISTINCT value) FILTER (NOT known) AS orphan_ids
FROM checks LEFT JOIN uses USING (table_name, column_name)
GROUP BY ALL
