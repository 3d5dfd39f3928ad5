, cohort AS (
    SELECT * FROM clean_sessions WHERE session_start >= TIMESTAMP '2023-01-05 00:00:00'
),
ranked AS (
    SELECT page_clicks, row_number() OVER (ORDER BY page_clicks) AS rn, count(*) OVER () AS n FROM cohort
),
fence AS (
    SELECT min(CASE WHEN 4 * rn >= n THEN page_clicks END) AS q1,
           min(CASE WHEN 4 * rn >= 3 * n THEN page_clicks END) AS q3
    FROM ranked
)
SELECT c.session_id, c.user_id, c.page_clicks,
       EXISTS (SELECT 1 FROM session_exclusions x WHERE x.session_id = c.session_id) AS listed
FROM cohort c, fence f
WHERE c.page_clicks > f.q3 + 3 * (f.q3 - f.q1)
