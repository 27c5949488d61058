SELECT review_id, user_id, date, member_since, (member_since - date)::INTEGER AS days_early
FROM dated_reviews JOIN dated_users USING (user_id)
WHERE date < member_since
