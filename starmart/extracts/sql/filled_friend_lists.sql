SELECT user_id, friends FROM raw_user WHERE trim(friends, ' ') NOT IN ('', 'None')
