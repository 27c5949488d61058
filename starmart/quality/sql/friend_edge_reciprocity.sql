SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
       CASE WHEN user_a = user_b THEN 'self' WHEN count(DISTINCT user_id) = 2 THEN 'mutual' ELSE 'one_way' END
           AS kind
FROM friend_items
GROUP BY user_a, user_b
