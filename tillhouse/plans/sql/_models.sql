-- The models that the other files in this folder read.
-- Numbers pass through VARCHAR between DOUBLE and DECIMAL: that keeps their decimal digits exactly.
WITH sales AS (
    SELECT sales_id, sales_person_id, customer_id, product_id,
           coalesce(quantity, 0) AS quantity,
           coalesce(discount, 0)::VARCHAR::DECIMAL(10, 2) AS discount,
           sales_date, sales_date::DATE AS sales_day, transaction_number
    FROM (SELECT DISTINCT * FROM raw_sales)
    WHERE sales_date IS NOT NULL
),
places AS (
    SELECT city_id, city_name, country_name FROM cities JOIN countries USING (country_id)
),
customers AS (
    SELECT DISTINCT customer_id, first_name || ' ' || last_name || '-' || customer_id AS customer_name,
           city_id, city_name, country_name, address
    FROM raw_customers JOIN places USING (city_id)
),
employees AS (
    SELECT DISTINCT employee_id, first_name || ' ' || last_name AS employee_name,
           CASE gender WHEN 'M' THEN 'Male' WHEN 'F' THEN 'Female' END AS gender,
           hire_date::DATE AS hire_date, (2024 - year(birth_date))::INT AS age,
           city_name, country_name
    FROM raw_employees JOIN places USING (city_id)
),
products AS (
    SELECT DISTINCT product_id, product_name, coalesce(price, 0)::VARCHAR::DECIMAL(18, 4) AS price,
           category_name, product_class, resistant, is_allergic, vitality_days
    FROM raw_products JOIN categories USING (category_id)
),
priced_lines AS (
    SELECT sales.*, product_name, category_name, product_class, price,
           sales_day - dayofweek(sales_day)::INT AS week_start,
           date_trunc('month', sales_day)::DATE AS month_start,
           quantity * price * (1 - discount) AS net
    FROM sales LEFT JOIN products USING (product_id)
),
summary_lines AS (
    SELECT priced_lines.*, employee_name AS employee, customer_name AS customer,
           c.city_id, c.city_name, c.country_name,
           round(quantity * price)::BIGINT AS gross_revenue, round(net)::BIGINT AS net_revenue
    FROM priced_lines
    JOIN customers c USING (customer_id)
    JOIN employees ON employee_id = sales_person_id
    WHERE category_name IS NOT NULL
),
staffed_lines AS (
    SELECT priced_lines.*, employee_name, city_name AS city, country_name AS country
    FROM priced_lines LEFT JOIN employees ON employee_id = sales_person_id
),
customer_weeks AS (
    SELECT customer_id, week_start, count(transaction_number) AS orders, sum(net) AS spend
    FROM priced_lines
    GROUP BY ALL
),
favourites AS (
    SELECT customer_id, category_name, count(*) AS purchase_count,
           count(*) OVER (PARTITION BY customer_id) AS category_count
    FROM priced_lines
    GROUP BY customer_id, category_name
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY count(*) DESC, category_name NULLS LAST) = 1
),
customer_sums AS (
    -- Money is in millionths here, so that ratios can be rounded in integers.
    SELECT customer_id, count(*) AS line_count, count(net) AS priced, sum(quantity) AS units,
           count(DISTINCT transaction_number) AS total_orders, sum(net) AS total_net,
           (sum(net) * 1000000)::HUGEINT AS spend,
           count(*) FILTER (discount > 0) AS discounted,
           (sum(if(discount > 0, net, 0)) * 1000000)::HUGEINT AS discounted_spend,
           min(sales_day) AS first_purchase_date, max(sales_day) AS last_purchase_date
    FROM priced_lines
    GROUP BY ALL
),
customer_ratios AS (
    SELECT *, list_transform(
               [[spend, priced * 1000000], [units, line_count],
                [discounted, total_orders], [discounted * factor, total_orders],
                [discounted_spend, spend],
                [week_orders, week_count], [week_spend, priced_weeks * 1000000]],
               lambda r: sign(r[1]) * sign(r[2])
                   * ((200 * abs(r[1]) + abs(r[2])) // nullif(2 * abs(r[2]), 0)) / 100) AS ratios
    FROM (
        SELECT *, coalesce(category_count * week_count, 1) AS factor
        FROM customer_sums
        LEFT JOIN favourites USING (customer_id)
        LEFT JOIN (
            SELECT customer_id, count(*) AS week_count, count(spend) AS priced_weeks,
                   sum(orders) AS week_orders, (sum(spend) * 1000000)::HUGEINT AS week_spend
            FROM customer_weeks
            GROUP BY ALL
        ) USING (customer_id)
    )
),
customer_mart AS (
    SELECT customer_id, customer_name, total_orders, total_net::VARCHAR::DOUBLE AS total_spent,
           ratios[1] AS average_order_value, ratios[2] AS average_basket_size,
           ratios[3] AS discount_rate, ratios[5] AS discount_amount_rate,
           category_name AS most_frequent_category,
           ratios[6] AS average_weekly_orders, ratios[7] AS average_weekly_spend,
           first_purchase_date, last_purchase_date, total_orders > 1 AS is_repeat_customer,
           (total_net * factor)::VARCHAR::DOUBLE AS scaled_spent, ratios[4] AS scaled_discount_rate
    FROM customer_ratios LEFT JOIN customers USING (customer_id)
),
complete_lines AS (
    SELECT customer_id, sales_date::DATE AS sales_day, quantity,
           price::VARCHAR::DECIMAL(19, 9) AS price, discount::VARCHAR::DECIMAL(11, 9) AS discount
    FROM (SELECT DISTINCT * FROM raw_sales WHERE COLUMNS(*) IS NOT NULL)
    JOIN (SELECT DISTINCT product_id, price FROM raw_products) USING (product_id)
),
rfm AS (
    SELECT customer_id,
           ((SELECT max(sales_day) FROM complete_lines)
               - max(sales_day) FILTER (quantity > 0))::INT AS recency,
           count(*) FILTER (quantity > 0) AS frequency,
           sum(price * discount * quantity) AS saved, sum(price * (1 - discount) * quantity) AS spent
    FROM complete_lines
    GROUP BY customer_id
    HAVING frequency > 0
),
baskets AS (
    SELECT DISTINCT transaction_number, product_id
    FROM sales
    WHERE transaction_number IS NOT NULL AND product_id IS NOT NULL
),
delivered AS (
    SELECT sales_id, sales_person_id, customer_id, product_id,
           coalesce(quantity, 0) AS quantity,
           coalesce(discount, 0)::VARCHAR::DECIMAL(10, 2) AS discount,
           sales_date, sales_date::DATE AS sales_day, transaction_number, record_loaded_at,
           d.quantity AS raw_quantity, d.discount AS raw_discount,
           sales_id IS NOT NULL
               AND count(*) OVER (PARTITION BY record_loaded_at, sales_id) = 1 AS accepted
    FROM (SELECT DISTINCT * FROM sales_deliveries WHERE sales_date IS NOT NULL) d
),
sale_versions AS (
    SELECT * EXCLUDE (raw_quantity, raw_discount, accepted) FROM delivered WHERE accepted
    UNION ALL
    SELECT *, NULL FROM sales
),
current_sales AS (
    SELECT * EXCLUDE (record_loaded_at)
    FROM sale_versions
    QUALIFY row_number() OVER (PARTITION BY sales_id ORDER BY record_loaded_at DESC NULLS LAST) = 1
),
file_columns AS (
    SELECT file_name, list(column_name) AS names, list(column_type) AS types
    FROM (
        SELECT 'sales.csv' AS file_name, * FROM (DESCRIBE raw_sales)
        UNION ALL SELECT 'customers.csv', * FROM (DESCRIBE raw_customers)
        UNION ALL SELECT 'employees.csv', * FROM (DESCRIBE raw_employees)
        UNION ALL SELECT 'products.csv', * FROM (DESCRIBE raw_products)
    )
    GROUP BY ALL
),
split_lines AS (
    SELECT *, list_transform(
               regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
               lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM landing_lines JOIN file_columns USING (file_name)
    WHERE line_no > 1 AND line_text <> ''
),
checked_lines AS (
    SELECT drop_id, file_name, line_no, line_text, fields,
           CASE WHEN len(fields) = len(types) THEN list_filter(names, lambda n, i:
               fields[i] IS NOT NULL AND NOT CASE types[i]
                   WHEN 'BIGINT' THEN fields[i] SIMILAR TO '[+-]?\d+'
                       AND try_cast(fields[i] AS BIGINT) IS NOT NULL
                   WHEN 'DOUBLE' THEN fields[i] SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)'
                   WHEN 'TIMESTAMP'
                       THEN fields[i] SIMILAR TO '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?'
                       AND try_cast(fields[i] AS TIMESTAMP) IS NOT NULL
                   ELSE true END)[1]
           END AS bad_column,
           CASE WHEN len(fields) <> len(types) THEN 'field_count'
                WHEN bad_column IS NOT NULL THEN 'bad_value' END AS reason
    FROM split_lines
)
