SELECT s.session_id, s.user_id, u.user_id IS NOT NULL AS user_found, u.gender, u.home_country, u.home_city,
       u.home_airport, u.birthdate, u.sign_up_date
FROM counted_sessions s LEFT JOIN users u ON u.user_id = s.user_id
