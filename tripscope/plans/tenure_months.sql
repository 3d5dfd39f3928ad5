SELECT user_id, CAST(trunc(date_diff('day', sign_up_date, DATE '2024-02-01') / 30.0) AS INTEGER) AS months_since_sign_up FROM users
