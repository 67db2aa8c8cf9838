SELECT row_no, 'user_id_not_null' AS constraint_name, NULL::BIGINT AS n_sharing FROM app_users WHERE user_id IS NULL
UNION ALL SELECT row_no, 'username_not_null', NULL FROM app_users WHERE username IS NULL
UNION ALL SELECT row_no, 'username_length', NULL FROM app_users WHERE length(username) > 50
UNION ALL SELECT row_no, 'email_length', NULL FROM app_users WHERE length(email) > 255
UNION ALL SELECT row_no, 'age_check', NULL FROM app_users WHERE age < 0
UNION ALL
SELECT row_no, name || '_unique', count(*) OVER (PARTITION BY name, value) AS n_sharing
FROM (SELECT row_no, user_id::VARCHAR AS user_id, username, email FROM app_users)
UNPIVOT (value FOR name IN (user_id, username, email))
QUALIFY n_sharing > 1
