SELECT u.user_id, count(arc.user_id) AS in_degree
FROM raw_user u LEFT JOIN friend_arcs arc ON arc.friend_id = u.user_id
GROUP BY ALL
