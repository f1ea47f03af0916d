WITH visits AS (
    SELECT customer_id, sales_day, sum(net) AS spent,
           sales_day - lag(sales_day) OVER (PARTITION BY customer_id ORDER BY sales_day) AS gap
    FROM priced_lines
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id, sales_day
)
SELECT customer_id, count(*) AS visits, max(sales_day) AS last_visit,
       sum(spent)::VARCHAR::DOUBLE AS total_spent, avg(gap) AS usual_gap_days,
       ((SELECT max(sales_day) FROM sales) - max(sales_day))::INT AS days_away
FROM visits
GROUP BY customer_id
HAVING count(*) >= 3 AND days_away * count(gap) > 3 * sum(gap)
