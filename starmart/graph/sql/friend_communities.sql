SELECT user_id, count(friend_id) AS degree FROM raw_user LEFT JOIN friend_links USING (user_id) GROUP BY ALL
