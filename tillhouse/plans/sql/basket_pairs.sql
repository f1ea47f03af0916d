WITH held AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS holders FROM baskets)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS shared_baskets,
       count(*) / a.holders AS confidence,
       count(*) * (SELECT count(DISTINCT transaction_number) FROM baskets) / (a.holders * b.holders)
           AS lift
FROM held a JOIN held b USING (transaction_number)
WHERE a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.holders, b.holders
HAVING count(*) >= 3
