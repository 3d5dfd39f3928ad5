SELECT h.trip_id, h.nights AS nights_orj, CAST(r.nights AS INTEGER) AS nights
FROM hotels h JOIN reservations r ON r.trip_id = h.trip_id
