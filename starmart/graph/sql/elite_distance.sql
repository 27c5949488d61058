WITH RECURSIVE reached (user_id, hops, nearest_elite_id) USING KEY (user_id) AS (
    SELECT DISTINCT user_id, 0, user_id FROM elite_items WHERE year IS NOT NULL
    UNION ALL
    SELECT link.friend_id, min(layer.hops) + 1, min(layer.nearest_elite_id)
    FROM reached layer
    JOIN friend_links link ON link.user_id = layer.user_id
    ANTI JOIN recurring.reached known ON known.user_id = link.friend_id
    GROUP BY link.friend_id
)
SELECT user_id, hops, nearest_elite_id FROM raw_user LEFT JOIN reached USING (user_id)
