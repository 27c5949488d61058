SELECT review_id, business_id, user_id FROM known_reviews
