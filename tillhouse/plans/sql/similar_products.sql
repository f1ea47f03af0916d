WITH bought AS (
    SELECT customer_id, product_id, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM sales
    WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY customer_id, product_id
),
pairs AS (
    SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_buyers,
           count(*) / (a.buyers + b.buyers - count(*)) AS similarity
    FROM bought a JOIN bought b USING (customer_id)
    WHERE a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.buyers, b.buyers
)
SELECT product_id,
       row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, other_product_id)::INT
           AS position,
       other_product_id, shared_buyers, similarity
FROM pairs
QUALIFY position <= 3
