WITH delivered AS (
    SELECT user_id, trim(item, ' ') AS friend_id
    FROM (SELECT user_id, unnest(string_split(friends, ',')) AS item FROM latest_users)
    WHERE trim(item, ' ') NOT IN ('', 'None')
),
exported AS (SELECT * FROM friend_items SEMI JOIN user_updates USING (user_id))
SELECT *, 'added' AS change FROM (SELECT * FROM delivered EXCEPT SELECT * FROM exported)
UNION ALL
SELECT *, 'removed' FROM (SELECT * FROM exported EXCEPT SELECT * FROM delivered)
