SELECT user_id, friend_id FROM friend_items
