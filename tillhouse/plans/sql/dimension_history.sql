WITH exported AS (
    SELECT 1 AS export, 'customer' AS entity, customer_id AS entity_id, to_json(r) AS whole_row,
           city_id, address
    FROM raw_customers r
    UNION ALL SELECT 2, 'customer', customer_id, to_json(r), city_id, address FROM later_customers r
    UNION ALL BY NAME (
        SELECT 1 AS export, 'product' AS entity, product_id AS entity_id, to_json(r) AS whole_row,
               price, category_id
        FROM raw_products r
        UNION ALL SELECT 2, 'product', product_id, to_json(r), price, category_id FROM later_products r
    )
)
SELECT entity, entity_id, if(min(export) = 1, DATE '2024-03-29', DATE '2024-04-05') AS valid_from,
       if(max(export) = 1, DATE '2024-04-05', NULL) AS valid_to, city_id, address, price, category_id
FROM exported
GROUP BY entity, entity_id, whole_row, city_id, address, price, category_id
