WITH gone AS (SELECT entity_id FROM deletions WHERE entity = 'user'),
edges AS (FROM friend_items WHERE user_id NOT IN (FROM gone) AND friend_id NOT IN (FROM gone))
SELECT user_id, erased,
       CASE WHEN NOT erased THEN (SELECT count(*) FROM edges e WHERE e.user_id = u.user_id) END AS friend_count,
       (SELECT count(*) FROM known_reviews r WHERE r.user_id = u.user_id AND NOT erased) AS review_rows,
       (SELECT count(*) FROM known_tips t WHERE t.user_id = u.user_id AND NOT erased) AS tip_rows,
       (SELECT count(DISTINCT year) FROM elite_items y WHERE y.user_id = u.user_id AND NOT erased) AS elite_rows,
       (SELECT count(*) FROM edges e WHERE e.user_id = u.user_id) AS friend_rows,
       (SELECT count(*) FROM edges e WHERE e.friend_id = u.user_id) AS listed_rows
FROM (SELECT user_id, user_id IN (FROM gone) AS erased FROM raw_user) u
