SELECT review_id, user_id, business_id, date, stars, cool, funny, useful FROM known_reviews
