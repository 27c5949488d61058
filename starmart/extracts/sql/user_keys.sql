SELECT user_id FROM raw_user
