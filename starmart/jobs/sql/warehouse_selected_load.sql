SELECT business_id, year(date)::INTEGER AS year, state, city,
       count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count
FROM known_reviews JOIN raw_business USING (business_id)
GROUP BY ALL
