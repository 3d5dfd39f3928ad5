SELECT user_id, booking_rate_per_session_segmentation FROM customer_segments
