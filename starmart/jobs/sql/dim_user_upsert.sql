SELECT user_id, name AS first_name,
       TRY_CAST(regexp_extract(trim(member_since, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS created_date,
       average_stars, fans AS follower_count, review_count,
       len([x FOR x IN string_split(coalesce(friends, ''), ',') IF trim(x, ' ') NOT IN ('', 'None')])
           AS friend_count,
       len([x FOR x IN string_split(coalesce(elite, ''), ',') IF trim(x, ' ') NOT IN ('', 'None')])
           AS elite_year_count,
       compliment_cool + compliment_cute + compliment_funny + compliment_hot + compliment_list
           + compliment_more + compliment_note + compliment_photos + compliment_plain
           + compliment_profile + compliment_writer AS compliment_count,
       cool + funny + useful AS reaction_count,
       CASE
           WHEN update_id IS NULL THEN 'kept'
           WHEN user_id IN (SELECT user_id FROM raw_user) THEN 'replaced'
           ELSE 'inserted'
       END AS status
FROM (
    SELECT * FROM latest_users
    UNION ALL BY NAME
    SELECT * FROM raw_user ANTI JOIN user_updates USING (user_id)
)
