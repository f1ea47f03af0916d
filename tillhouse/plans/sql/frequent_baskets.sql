WITH RECURSIVE threshold AS (
    SELECT greatest(5, count(DISTINCT transaction_number) / 1000) AS needed FROM baskets
),
occurrences AS (
    SELECT DISTINCT transaction_number, []::BIGINT[] AS members FROM baskets
    UNION ALL
    SELECT transaction_number, list_append(members, product_id)
    FROM occurrences JOIN baskets USING (transaction_number)
    WHERE len(members) = 0 OR product_id > members[-1]
    QUALIFY count(*) OVER (PARTITION BY members, product_id) >= (SELECT needed FROM threshold)
)
SELECT array_to_string(members, ',') AS product_ids, len(members)::INT AS set_size, count(*) AS baskets
FROM occurrences
WHERE len(members) > 0
GROUP BY members
