SELECT * FROM clean_sessions WHERE session_start >= TIMESTAMP '2023-01-05 00:00:00'
