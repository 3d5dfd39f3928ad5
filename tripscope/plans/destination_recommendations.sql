, visited AS (
    SELECT DISTINCT user_id, coalesce(destination, hotel_city) AS place
    FROM trip_rows
    WHERE live AND trip_id IS NOT NULL AND coalesce(destination, hotel_city) <> ''
      AND user_id IN (SELECT user_id FROM customer_segments)
), popularity AS (
    SELECT place, count(*) AS users FROM visited GROUP BY place
), shared AS (
    SELECT a.place AS own, b.place AS destination, count(*) AS users
    FROM visited a JOIN visited b ON a.user_id = b.user_id AND a.place <> b.place
    GROUP BY ALL
), scored AS (
    SELECT user_id, s.destination, sum(s.users / sqrt(o.users * d.users)) AS score
    FROM visited v JOIN shared s ON s.own = v.place JOIN popularity o ON o.place = s.own JOIN popularity d ON d.place = s.destination
    WHERE NOT EXISTS (SELECT 1 FROM visited k WHERE k.user_id = v.user_id AND k.place = s.destination)
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 9) DESC, destination) AS rank FROM scored
)
SELECT user_id, rank::int AS rank, destination, score FROM ranked WHERE rank <= 5
