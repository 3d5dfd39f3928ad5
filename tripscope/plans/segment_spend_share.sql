, label_rows AS (
    SELECT 'booking_rate_per_session_segmentation' AS segmentation, booking_rate_per_session_segmentation AS label,
           total_trips, total_paid_for_flights_after_disc, total_paid_for_hotels_after_disc
    FROM customer_segments
    UNION ALL
    SELECT 'budget_segmentation', budget_segmentation,
           total_trips, total_paid_for_flights_after_disc, total_paid_for_hotels_after_disc
    FROM customer_segments
    UNION ALL
    SELECT 'flyer_segmentation', flyer_segmentation,
           total_trips, total_paid_for_flights_after_disc, total_paid_for_hotels_after_disc
    FROM customer_segments
), sums AS (
    SELECT segmentation, label, CAST(count(*) AS BIGINT) AS users, CAST(sum(total_trips) AS BIGINT) AS trips,
           sum(total_paid_for_flights_after_disc) AS flight_spend, sum(total_paid_for_hotels_after_disc) AS hotel_spend
    FROM label_rows
    GROUP BY segmentation, label
)
SELECT segmentation, label,
       users, users / nullif(sum(users) OVER (PARTITION BY segmentation), 0) AS user_share,
       trips, trips / nullif(sum(trips) OVER (PARTITION BY segmentation), 0) AS trip_share,
       flight_spend, flight_spend / nullif(sum(flight_spend) OVER (PARTITION BY segmentation), 0) AS flight_spend_share,
       hotel_spend, hotel_spend / nullif(sum(hotel_spend) OVER (PARTITION BY segmentation), 0) AS hotel_spend_share
FROM sums
