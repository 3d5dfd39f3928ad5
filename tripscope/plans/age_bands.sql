SELECT user_id,
       CASE
           WHEN round(age_float) BETWEEN 18 AND 25 THEN '18-25'
           WHEN round(age_float) BETWEEN 26 AND 30 THEN '26-30'
           WHEN round(age_float) BETWEEN 31 AND 40 THEN '31-40'
           WHEN round(age_float) BETWEEN 41 AND 50 THEN '41-50'
           WHEN round(age_float) > 50 THEN '50+'
       END AS age_group
FROM user_ages
