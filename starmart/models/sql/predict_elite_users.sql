SELECT user_id, user_id IN (SELECT user_id FROM elite_items WHERE year IS NOT NULL) AS is_elite
FROM dated_users
WHERE member_since IS NULL OR member_since >= DATE '2017-01-01'
