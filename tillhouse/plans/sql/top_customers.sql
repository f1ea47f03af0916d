SELECT row_number() OVER (ORDER BY sum(net_revenue) DESC, customer NULLS LAST)::INT AS position,
       customer, sum(net_revenue)::DOUBLE AS revenue
FROM summary_lines
GROUP BY customer
QUALIFY position <= 10
