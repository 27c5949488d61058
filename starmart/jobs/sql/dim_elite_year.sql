SELECT DISTINCT user_id, year, review_count, fans AS follower_count, average_stars
FROM elite_items JOIN raw_user USING (user_id)
WHERE year IS NOT NULL
