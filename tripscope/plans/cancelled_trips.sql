SELECT trip_id, true AS cancellation FROM clean_sessions WHERE trip_id IS NOT NULL AND cancellation
