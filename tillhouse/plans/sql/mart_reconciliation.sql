SELECT p.sales_day, count(*) AS staged_lines, count(s.sales_id) AS summary_lines,
       coalesce(sum(p.net), 0)::VARCHAR::DOUBLE AS staged_net,
       coalesce(sum(p.net) FILTER (s.sales_id IS NULL), 0)::VARCHAR::DOUBLE AS dropped_net,
       coalesce(sum(s.net_revenue), 0)::DOUBLE AS summary_revenue,
       coalesce(sum(s.net_revenue - s.net), 0)::VARCHAR::DOUBLE AS rounding_difference
FROM priced_lines p LEFT JOIN summary_lines s ON s.sales_id = p.sales_id
GROUP BY ALL
