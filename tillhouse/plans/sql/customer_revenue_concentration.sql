SELECT customer_id, revenue, row_number() OVER ranking AS position,
       sum(revenue) OVER ranking AS cumulative_revenue,
       cumulative_revenue / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM (SELECT customer_id, sum(net_revenue)::DOUBLE AS revenue FROM summary_lines GROUP BY ALL)
WINDOW ranking AS (ORDER BY revenue DESC, customer_id)
