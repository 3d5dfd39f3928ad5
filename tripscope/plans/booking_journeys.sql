, booking_sessions AS (
    SELECT session_id
    FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY session_start, session_id) AS nth
        FROM clean_sessions
        WHERE trip_id IS NOT NULL
    )
    WHERE nth = 1 AND cancellation IS NOT TRUE
), steps AS (
    SELECT *, session_id IN (SELECT session_id FROM booking_sessions) AS books,
           session_id IN (SELECT session_id FROM session_exclusions WHERE session_id IS NOT NULL) AS listed
    FROM clean_sessions
    WHERE trip_id IS NULL OR session_id IN (SELECT session_id FROM booking_sessions)
), numbered AS (
    SELECT *, coalesce(sum(books::int) OVER (
               PARTITION BY user_id ORDER BY session_start, session_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS journey
    FROM steps
)
SELECT max(trip_id) FILTER (books) AS trip_id, user_id, max(session_start) FILTER (books) AS booked_at, min(session_start) AS started_at,
       count(*) AS sessions, sum(page_clicks)::bigint AS page_clicks,
       sum(date_diff('microsecond', session_start, session_end) / 60000000.0) AS minutes,
       count(*) FILTER (flight_discount OR hotel_discount) AS discount_sessions,
       max(trip_id) FILTER (books) NOT IN (SELECT trip_id FROM cancel_counts WHERE trip_id IS NOT NULL) AS kept
FROM numbered
WHERE NOT listed
GROUP BY user_id, journey
HAVING count(*) FILTER (books) > 0
