SELECT user_id, friend_id, count(*) AS copies FROM friend_items GROUP BY ALL HAVING count(*) > 1
