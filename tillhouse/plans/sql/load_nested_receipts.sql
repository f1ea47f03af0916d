WITH records AS (
    SELECT DISTINCT receipt_id, try_cast(record_json AS JSON) AS record FROM receipt_records
),
items AS (
    SELECT receipt_id, record, unnest(lines) AS line, generate_subscripts(lines, 1)::INT AS line_no
    FROM (SELECT *, record -> '$.lines[*]' AS lines FROM records)
),
typed AS (
    SELECT *, list_transform(
               [line -> 'sales_id', record -> 'sales_person_id', record -> '$.customer.customer_id',
                line -> 'product_id', line -> 'quantity'],
               lambda n: CASE WHEN json_type(n) LIKE '%INT' THEN try_cast(n AS BIGINT) END) AS integers
    FROM items
)
SELECT receipt_id, line_no, integers[1] AS sales_id, integers[2] AS sales_person_id,
       integers[3] AS customer_id, integers[4] AS product_id, integers[5] AS quantity,
       try_cast((line -> 'discount')::VARCHAR AS DOUBLE) AS discount,
       CASE WHEN (record ->> 'sales_date') SIMILAR TO '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d+)?'
            THEN try_cast(record ->> 'sales_date' AS TIMESTAMP) END AS sales_date,
       CASE WHEN json_type(record, 'transaction_number') = 'VARCHAR'
            THEN record ->> 'transaction_number' END AS transaction_number
FROM typed
