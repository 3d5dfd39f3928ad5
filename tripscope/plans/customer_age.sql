SELECT user_id, age_float, CAST(round(age_float) AS INTEGER) AS age FROM user_ages
