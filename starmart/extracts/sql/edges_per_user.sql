SELECT user_id, count(*) AS friend_count FROM friend_items GROUP BY ALL
