SELECT session_id,
       CASE WHEN NOT trip_cancelled AND (coalesce(flight_discount, false) OR coalesce(hotel_discount, false)) THEN 1 ELSE 0 END AS any_discount,
       CASE WHEN NOT trip_cancelled AND coalesce(hotel_discount, false) THEN 1 ELSE 0 END AS hotel_discount,
       CASE WHEN NOT trip_cancelled AND coalesce(flight_discount, false) THEN 1 ELSE 0 END AS flight_discount
FROM marked_sessions
