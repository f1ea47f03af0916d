SELECT * REPLACE (discount::DOUBLE AS discount)
FROM sales
WHERE sales_day BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
