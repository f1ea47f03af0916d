SELECT DISTINCT sales_id, sales_date::DATE AS sales_day,
       CASE WHEN sales_date IS NULL THEN 'undated'
            WHEN (customer_id IN (SELECT customer_id FROM raw_customers)) IS NOT TRUE
                THEN 'unknown_customer'
            WHEN customer_id NOT IN (SELECT customer_id FROM customers) THEN 'unplaced_customer'
            WHEN (sales_person_id IN (SELECT employee_id FROM raw_employees)) IS NOT TRUE
                THEN 'unknown_employee'
            WHEN sales_person_id NOT IN (SELECT employee_id FROM employees) THEN 'unplaced_employee'
            WHEN (product_id IN (SELECT product_id FROM raw_products)) IS NOT TRUE
                THEN 'unknown_product'
            ELSE 'uncategorised_product' END AS reason
FROM raw_sales
WHERE sales_id NOT IN (SELECT sales_id FROM summary_lines)
