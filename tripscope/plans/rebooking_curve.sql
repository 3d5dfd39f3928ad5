, booking_sessions AS (
    SELECT user_id, session_id, session_start
    FROM (
        SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY session_start, session_id) AS nth
        FROM clean_sessions
        WHERE trip_id IS NOT NULL
    )
    WHERE nth = 1 AND cancellation IS NOT TRUE
), followed AS (
    SELECT user_id, session_start::date AS booked_on,
           lead(session_start::date) OVER (PARTITION BY user_id ORDER BY session_start, session_id) AS next_on
    FROM booking_sessions
), waits AS (
    SELECT user_id, next_on IS NOT NULL AS again,
           date_diff('day', booked_on, coalesce(next_on, (SELECT max(session_start)::date FROM clean_sessions))) AS day
    FROM followed
), labels AS (
    UNPIVOT (SELECT user_id, booking_rate_per_session_segmentation, budget_segmentation, flyer_segmentation FROM customer_segments)
    ON booking_rate_per_session_segmentation, budget_segmentation, flyer_segmentation INTO NAME segmentation VALUE label
), per_day AS (
    SELECT segmentation, label, day, count(*) AS ended, count(*) FILTER (again) AS rebooked
    FROM waits JOIN labels USING (user_id)
    GROUP BY segmentation, label, day
), curve AS (
    SELECT segmentation, label, day, rebooked,
           (sum(ended) OVER (PARTITION BY segmentation, label ORDER BY day DESC))::bigint AS at_risk
    FROM per_day
)
SELECT segmentation, label, day::int AS day, at_risk, rebooked,
       1 - list_product(list(1 - rebooked / at_risk) OVER (PARTITION BY segmentation, label ORDER BY day)) AS share_rebooked
FROM curve
WHERE rebooked > 0
