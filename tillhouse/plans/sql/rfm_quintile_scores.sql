SELECT customer_id,
       (1 + 5 * (rank() OVER (ORDER BY recency DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER ())::INT AS monetary_score
FROM rfm
WHERE spent IS NOT NULL
