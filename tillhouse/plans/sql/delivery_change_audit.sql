WITH steps AS (
    SELECT record_loaded_at, sales_day, lag(sales_day) OVER history AS day_before,
           (sales_person_id, customer_id, product_id, quantity, discount, sales_date,
            transaction_number) AS content,
           lag(content) OVER history IS NOT DISTINCT FROM content AS same
    FROM sale_versions
    WINDOW history AS (PARTITION BY sales_id ORDER BY record_loaded_at NULLS FIRST)
),
events AS (
    SELECT record_loaded_at, if(sales_date IS NULL, 'undated', 'dated') AS event FROM sales_deliveries
    UNION ALL
    SELECT record_loaded_at, if(accepted, 'accepted', 'rejected') FROM delivered
    UNION ALL
    SELECT record_loaded_at,
           CASE WHEN day_before IS NULL THEN 'inserted' WHEN same THEN 'unchanged'
                WHEN day_before = sales_day THEN 'edited' ELSE 'moved' END
    FROM steps
    WHERE record_loaded_at IS NOT NULL
)
SELECT record_loaded_at,
       count(*) FILTER (event IN ('dated', 'undated')) AS received,
       count(*) FILTER (event = 'undated') AS undated,
       count(*) FILTER (event = 'dated') - count(*) FILTER (event IN ('accepted', 'rejected'))
           AS repeated,
       count(*) FILTER (event = 'rejected') AS rejected,
       count(*) FILTER (event = 'inserted') AS inserted,
       count(*) FILTER (event = 'unchanged') AS unchanged,
       count(*) FILTER (event IN ('edited', 'moved')) AS updated,
       count(*) FILTER (event = 'moved') AS moved
FROM events
GROUP BY ALL
