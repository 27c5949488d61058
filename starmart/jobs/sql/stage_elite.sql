SELECT user_id, year FROM elite_items
