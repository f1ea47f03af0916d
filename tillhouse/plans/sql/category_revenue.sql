SELECT category_name, revenue, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (SELECT category_name, sum(net_revenue)::DOUBLE AS revenue FROM summary_lines GROUP BY ALL)
