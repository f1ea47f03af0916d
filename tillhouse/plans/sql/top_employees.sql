SELECT row_number() OVER (
           ORDER BY sum(net) DESC NULLS LAST, employee_name NULLS LAST, city NULLS LAST, country
       )::INT AS position,
       employee_name, city, country, sum(net)::VARCHAR::DOUBLE AS total_sale_rev
FROM staffed_lines
GROUP BY employee_name, city, country
QUALIFY position <= 10
