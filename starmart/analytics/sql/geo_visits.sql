SELECT state, city, count(*) FILTER (user_id IS NULL) AS visit_count, count(DISTINCT user_id) AS reviewer_count
FROM (SELECT business_id, user_id FROM known_reviews UNION ALL SELECT business_id, NULL FROM visit_items)
JOIN raw_business USING (business_id)
GROUP BY ALL
