SELECT booking_rate_per_session_segmentation, budget_segmentation, flyer_segmentation, CAST(count(*) AS BIGINT) AS users,
       count(*) / sum(count(*)) OVER () AS share
FROM customer_segments
GROUP BY booking_rate_per_session_segmentation, budget_segmentation, flyer_segmentation
