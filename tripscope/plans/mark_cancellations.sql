SELECT session_id, trip_id, trip_cancelled, CAST(weight AS BIGINT) AS weight FROM marked_sessions
