SELECT user_id,
       CAST(CASE gender WHEN 'F' THEN 0 WHEN 'M' THEN 1 WHEN 'O' THEN 2 END AS INTEGER) AS gender,
       CAST(CASE home_country WHEN 'usa' THEN 0 WHEN 'canada' THEN 1 END AS INTEGER) AS home_country
FROM users
