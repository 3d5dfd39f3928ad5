SELECT trip_id,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(count(CASE WHEN cancellation THEN 1 END) AS BIGINT) AS cancelling_sessions,
       count(CASE WHEN cancellation THEN 1 END) > 0 AS cancelled,
       min(session_start) AS first_session_start,
       max(session_start) AS last_session_start
FROM clean_sessions
WHERE trip_id IS NOT NULL
GROUP BY trip_id
