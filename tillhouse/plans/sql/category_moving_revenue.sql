WITH calendar AS (
    SELECT category_name,
           unnest(generate_series(min(min(sales_day)) OVER (), max(max(sales_day)) OVER (),
                                  INTERVAL 1 DAY))::DATE AS sales_day
    FROM summary_lines
    GROUP BY category_name
),
daily AS (
    SELECT category_name, sales_day, coalesce(sum(net_revenue), 0)::DOUBLE AS revenue
    FROM calendar LEFT JOIN summary_lines USING (category_name, sales_day)
    GROUP BY ALL
)
SELECT *, sum(revenue) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d,
       sum(revenue) OVER series AS running_revenue
FROM daily
WINDOW series AS (PARTITION BY category_name ORDER BY sales_day)
