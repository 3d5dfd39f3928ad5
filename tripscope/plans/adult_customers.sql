SELECT user_id, age_float FROM user_ages WHERE age_float >= 18
