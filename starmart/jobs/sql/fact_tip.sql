SELECT business_id, user_id, date, text, compliment_count FROM known_tips
