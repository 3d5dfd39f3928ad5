SELECT user_id,
       CAST(coalesce(sum(number_of_sessions_per_trip), 0) AS BIGINT) AS total_number_of_sessions,
       CAST(coalesce(sum(number_of_page_click_per_trip), 0) AS BIGINT) AS total_number_of_page_clicks,
       coalesce(sum(minutes_centi), 0) / 100.0 AS total_session_duration_in_minutes
FROM user_trips
GROUP BY user_id
