SELECT session_id, (epoch_us(session_end) - epoch_us(session_start)) / 60000000.0 AS minutes FROM clean_sessions
