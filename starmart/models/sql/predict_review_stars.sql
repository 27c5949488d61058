SELECT review_id, stars
FROM dated_reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars BETWEEN 1 AND 5 AND date >= DATE '2021-01-01'
