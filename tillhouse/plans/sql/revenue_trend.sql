SELECT grain, period_start, sum(gross_revenue)::DOUBLE AS gross_revenue,
       sum(net_revenue)::DOUBLE AS net_revenue
FROM (
    SELECT *, unnest(['day', 'week', 'month']) AS grain,
           unnest([sales_day, week_start, month_start]) AS period_start
    FROM summary_lines
)
GROUP BY ALL
