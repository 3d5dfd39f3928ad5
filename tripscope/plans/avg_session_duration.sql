SELECT user_id, avg_session_dur_min FROM customer_segments
