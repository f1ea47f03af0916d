SELECT source_name, newest,
       date_diff('microsecond', newest, TIMESTAMP '2024-04-05 09:00:00') / 3600000000 AS age_hours,
       coalesce(age_hours > 6, true) AS is_stale
FROM (
    SELECT 'sales_deliveries' AS source_name, max(record_loaded_at) AS newest FROM sales_deliveries
    UNION ALL SELECT 'raw_sales', max(sales_date) FROM raw_sales
    UNION ALL SELECT 'raw_products', max(modify_date) FROM raw_products
)
