SELECT user_id, bargain_hunter_index FROM customer_segments
