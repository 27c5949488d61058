SELECT user_id, friend_count, elite_year_count FROM user_profiles
