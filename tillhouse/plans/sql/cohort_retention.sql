WITH members AS (
    SELECT customer_id, min(week_start) AS cohort_week,
           count(*) OVER (PARTITION BY min(week_start)) AS cohort_size
    FROM customer_weeks
    WHERE customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT cohort_week, ((week_start - cohort_week) // 7)::INT AS week_offset,
       count(*) AS active_customers, cohort_size, count(*) / cohort_size AS retention
FROM customer_weeks JOIN members USING (customer_id)
GROUP BY cohort_week, week_offset, cohort_size
