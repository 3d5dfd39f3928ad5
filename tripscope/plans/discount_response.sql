, booking_sessions AS (
    SELECT trip_id, session_id, trip_id IN (SELECT trip_id FROM cancel_counts) AS cancelled
    FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY session_start, session_id) AS nth
        FROM clean_sessions
        WHERE trip_id IS NOT NULL
    )
    WHERE nth = 1 AND cancellation IS NOT TRUE
), visits AS (
    SELECT c.user_id, b.session_id IS NOT NULL AS booked, coalesce(NOT b.cancelled, false) AS kept,
           CASE WHEN flight_discount AND hotel_discount THEN 'both' WHEN flight_discount THEN 'flight'
                WHEN hotel_discount THEN 'hotel' ELSE 'none' END AS offer
    FROM counted_sessions c
    LEFT JOIN booking_sessions b ON b.session_id = c.session_id
    WHERE c.trip_id IS NULL OR b.session_id IS NOT NULL
), labels AS (
    UNPIVOT (SELECT user_id, booking_rate_per_session_segmentation, budget_segmentation, flyer_segmentation FROM customer_segments)
    ON booking_rate_per_session_segmentation, budget_segmentation, flyer_segmentation INTO NAME segmentation VALUE label
)
SELECT segmentation, label, offer, count(*) AS visits,
       count(*) FILTER (booked) AS bookings, count(*) FILTER (kept) AS kept_bookings,
       count(*) FILTER (booked) / count(*) AS booking_rate, count(*) FILTER (kept) / count(*) AS kept_rate
FROM visits JOIN labels USING (user_id)
GROUP BY segmentation, label, offer
