, labels AS (
    UNPIVOT (SELECT user_id, booking_rate_per_session_segmentation, budget_segmentation, flyer_segmentation FROM customer_segments)
    ON booking_rate_per_session_segmentation, budget_segmentation, flyer_segmentation INTO NAME segmentation VALUE label
), kept_trips AS (
    SELECT DISTINCT user_id, trip_id, coalesce(destination, hotel_city) AS place
    FROM trip_rows
    WHERE live AND trip_id IS NOT NULL AND coalesce(destination, hotel_city) IS NOT NULL
      AND user_id IN (SELECT user_id FROM customer_segments)
), everyone AS (
    SELECT place, count(*) / (SELECT count(*) FROM kept_trips) AS overall FROM kept_trips GROUP BY place
), label_totals AS (
    SELECT segmentation, label, count(*) AS total FROM kept_trips JOIN labels USING (user_id) GROUP BY ALL
), counts AS (
    SELECT segmentation, label, place, count(*) AS trips, count(DISTINCT user_id) AS users
    FROM kept_trips JOIN labels USING (user_id) GROUP BY ALL
)
SELECT segmentation, label, place AS destination, trips, users, trips / total AS share, trips / total / overall AS lift
FROM counts JOIN label_totals USING (segmentation, label) JOIN everyone USING (place)
