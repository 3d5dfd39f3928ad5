SELECT 'session_repeat_copies' AS "check", CAST(count(*) - count(DISTINCT session_id) AS BIGINT) AS violations FROM sessions
UNION ALL
SELECT 'session_end_missing', count(DISTINCT CASE WHEN session_end IS NULL THEN session_id END) FROM sessions
UNION ALL
SELECT 'session_end_before_start', count(DISTINCT CASE WHEN session_end < session_start THEN session_id END) FROM sessions
UNION ALL
SELECT 'session_unknown_user', count(DISTINCT session_id) FROM sessions s
WHERE NOT EXISTS (SELECT 1 FROM users u WHERE u.user_id = s.user_id)
UNION ALL
SELECT 'trip_without_booking', count(DISTINCT trip_id) FROM sessions s
WHERE trip_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM flights f WHERE f.trip_id = s.trip_id)
  AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.trip_id = s.trip_id)
UNION ALL
SELECT 'booking_without_session', count(*) FROM (SELECT trip_id FROM flights UNION SELECT trip_id FROM hotels) b
WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.trip_id = b.trip_id)
UNION ALL
SELECT 'hotel_nonpositive_nights', count(*) FROM hotels WHERE nights <= 0
UNION ALL
SELECT 'hotel_name_without_separator', count(*) FROM hotels WHERE NOT contains(hotel_name, ' - ')
UNION ALL
SELECT 'user_minor', count(*) FROM user_ages WHERE age_float < 18
UNION ALL
SELECT 'user_gender_unknown', count(*) FROM users WHERE gender IS NULL OR gender NOT IN ('F', 'M', 'O')
UNION ALL
SELECT 'user_country_unknown', count(*) FROM users WHERE home_country IS NULL OR home_country NOT IN ('usa', 'canada', 'other')
UNION ALL
SELECT 'exclusion_not_in_log', count(DISTINCT session_id) FROM session_exclusions x
WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.session_id = x.session_id)
