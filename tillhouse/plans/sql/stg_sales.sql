SELECT * REPLACE (discount::DOUBLE AS discount) FROM sales
