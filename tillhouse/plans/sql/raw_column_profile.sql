WITH records AS (
    SELECT 'raw_sales' AS table_name, to_json(t) AS record FROM raw_sales t
    UNION ALL SELECT 'raw_customers', to_json(t) FROM raw_customers t
    UNION ALL SELECT 'raw_employees', to_json(t) FROM raw_employees t
    UNION ALL SELECT 'raw_products', to_json(t) FROM raw_products t
)
SELECT table_name, column_name, count(record) AS row_count,
       count(record) - count(DISTINCT record) AS repeated_rows,
       count(record) - count(record ->> column_name) AS null_count,
       count(DISTINCT record ->> column_name) AS distinct_count
FROM (SELECT 'raw_' || file_name[:-5] AS table_name, unnest(names) AS column_name FROM file_columns)
LEFT JOIN records USING (table_name)
GROUP BY ALL
