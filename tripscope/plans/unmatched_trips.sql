SELECT trip_id, 'sessions_only' AS side
FROM (SELECT DISTINCT trip_id FROM sessions WHERE trip_id IS NOT NULL) s
WHERE NOT EXISTS (SELECT 1 FROM flights f WHERE f.trip_id = s.trip_id)
  AND NOT EXISTS (SELECT 1 FROM hotels h WHERE h.trip_id = s.trip_id)
UNION ALL
SELECT trip_id, 'bookings_only'
FROM (SELECT trip_id FROM flights UNION SELECT trip_id FROM hotels) b
WHERE b.trip_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sessions s WHERE s.trip_id = b.trip_id)
