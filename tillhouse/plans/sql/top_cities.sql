SELECT row_number() OVER (ORDER BY sum(net_revenue) DESC, city_name, country_name)::INT AS position,
       city_name, country_name, sum(net_revenue)::DOUBLE AS revenue
FROM summary_lines
GROUP BY city_name, country_name
QUALIFY position <= 10
