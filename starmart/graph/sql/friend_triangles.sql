WITH corners AS (
    SELECT a.user_id, count(*) AS triangles
    FROM friend_links a
    JOIN friend_links b ON b.user_id = a.user_id AND a.friend_id < b.friend_id
    JOIN friend_links c ON c.user_id = a.friend_id AND c.friend_id = b.friend_id
    GROUP BY ALL
)
SELECT user_id, count(friend_id) AS degree, coalesce(triangles, 0) AS triangle_count,
       CASE WHEN degree < 2 THEN 0 ELSE 2 * triangle_count / (degree * (degree - 1)) END AS clustering
FROM raw_user LEFT JOIN friend_links USING (user_id) LEFT JOIN corners USING (user_id)
GROUP BY user_id, triangles
