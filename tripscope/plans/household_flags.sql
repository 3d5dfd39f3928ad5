SELECT user_id,
       CASE WHEN has_children THEN 1 ELSE 0 END AS has_children,
       CASE WHEN married THEN 1 ELSE 0 END AS is_married,
       CASE WHEN has_children AND married THEN 1 ELSE 0 END AS is_family
FROM users
