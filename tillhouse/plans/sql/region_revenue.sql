SELECT country_name, sum(net_revenue)::DOUBLE AS revenue FROM summary_lines GROUP BY ALL
