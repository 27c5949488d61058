WITH mutual AS (
    SELECT user_id, friend_id FROM friend_arcs INTERSECT SELECT friend_id, user_id FROM friend_arcs
),
candidates AS (
    SELECT a.user_id, b.user_id AS candidate_id, count(*) AS common_friends
    FROM mutual a JOIN mutual b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id
    GROUP BY ALL
)
SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY common_friends DESC, candidate_id))::INTEGER AS rank
FROM candidates c ANTI JOIN friend_links link ON link.user_id = c.user_id AND link.friend_id = c.candidate_id
QUALIFY rank <= 5
