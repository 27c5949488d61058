SELECT user_id, coalesce(COLUMNS('^(useful|funny|cool|compliment_.*)$'), 0) AS "\1" FROM raw_user
