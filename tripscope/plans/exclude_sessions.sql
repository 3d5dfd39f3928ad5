SELECT * FROM clean_sessions c WHERE NOT EXISTS (SELECT 1 FROM session_exclusions x WHERE x.session_id = c.session_id)
