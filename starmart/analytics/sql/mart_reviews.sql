SELECT review_id, business_id, user_id, r.stars, r.cool, r.funny, r.useful,
       b.name AS business_name, b.stars AS business_stars, categories, state, city, postal_code,
       first_name, follower_count, friend_count,
       date, year(date)::INTEGER AS year, month(date)::INTEGER AS month, week(date)::INTEGER AS week
FROM known_reviews r JOIN raw_business b USING (business_id) JOIN user_profiles USING (user_id)
