SELECT * FROM customer_segments
