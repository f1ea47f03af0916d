WITH league AS (
    SELECT month_start, sales_person_id AS employee_id, sum(net_revenue)::DOUBLE AS revenue,
           rank() OVER (PARTITION BY month_start ORDER BY sum(net_revenue) DESC)::INT AS revenue_rank
    FROM summary_lines
    GROUP BY month_start, sales_person_id
)
SELECT league.*, earlier.revenue_rank AS previous_rank
FROM league
LEFT JOIN league earlier
    ON earlier.employee_id = league.employee_id
    AND earlier.month_start + INTERVAL 1 MONTH = league.month_start
