, category_values AS (
    SELECT 'gender' AS feature, CAST(gender AS VARCHAR) AS value FROM customer_segments
    UNION ALL
    SELECT 'home_country' AS feature, CAST(home_country AS VARCHAR) AS value FROM customer_segments
    UNION ALL
    SELECT 'home_city' AS feature, CAST(home_city AS VARCHAR) AS value FROM customer_segments
    UNION ALL
    SELECT 'has_children' AS feature, CAST(has_children AS VARCHAR) AS value FROM customer_segments
    UNION ALL
    SELECT 'is_married' AS feature, CAST(is_married AS VARCHAR) AS value FROM customer_segments
    UNION ALL
    SELECT 'is_family' AS feature, CAST(is_family AS VARCHAR) AS value FROM customer_segments
    UNION ALL
    SELECT 'age_group' AS feature, CAST(age_group AS VARCHAR) AS value FROM customer_segments
    UNION ALL
    SELECT 'booking_rate_per_session_segmentation' AS feature, CAST(booking_rate_per_session_segmentation AS VARCHAR) AS value FROM customer_segments
    UNION ALL
    SELECT 'budget_segmentation' AS feature, CAST(budget_segmentation AS VARCHAR) AS value FROM customer_segments
    UNION ALL
    SELECT 'flyer_segmentation' AS feature, CAST(flyer_segmentation AS VARCHAR) AS value FROM customer_segments
)
SELECT feature, value, CAST(count(*) AS BIGINT) AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY feature) AS share
FROM category_values
GROUP BY feature, value
