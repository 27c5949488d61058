SELECT review_id, stars > 3 AS is_positive
FROM dated_reviews
WHERE text IS NOT NULL AND stars IN (1, 2, 4, 5) AND date >= DATE '2021-01-01'
