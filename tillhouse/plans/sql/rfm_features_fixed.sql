SELECT customer_id, recency, frequency, spent::VARCHAR::DOUBLE AS monetary FROM rfm
