SELECT user_id,
       CAST(date_trunc('month', session_start) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS sessions,
       CAST(coalesce(sum(page_clicks), 0) AS BIGINT) AS page_clicks,
       coalesce(sum(epoch_us(session_end) - epoch_us(session_start)), 0) / 60000000.0 AS minutes,
       CAST(count(*) FILTER (WHERE trip_id IS NOT NULL AND NOT coalesce(cancellation, false)) AS BIGINT) AS bookings,
       CAST(count(*) FILTER (WHERE coalesce(cancellation, false)) AS BIGINT) AS cancellations
FROM counted_sessions
WHERE user_id IN (SELECT user_id FROM customer_features)
GROUP BY user_id, CAST(date_trunc('month', session_start) AS DATE)
