WITH RECURSIVE labels (user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM raw_user
    UNION ALL
    SELECT link.friend_id, min(changed.component_id)
    FROM labels changed
    JOIN friend_links link ON link.user_id = changed.user_id
    JOIN recurring.labels known ON known.user_id = link.friend_id
    WHERE changed.component_id < known.component_id
    GROUP BY link.friend_id
)
SELECT user_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels
