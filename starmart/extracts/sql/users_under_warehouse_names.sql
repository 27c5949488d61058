SELECT * EXCLUDE (friends, elite)
         RENAME (name AS first_name, member_since AS created_date, fans AS follower_count)
FROM dated_users
