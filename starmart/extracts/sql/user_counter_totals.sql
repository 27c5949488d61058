SELECT user_id, compliment_count, reaction_count FROM user_profiles
