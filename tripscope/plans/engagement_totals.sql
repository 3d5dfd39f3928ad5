SELECT user_id, total_number_of_sessions, total_number_of_page_clicks, total_session_duration_in_minutes FROM customer_features
