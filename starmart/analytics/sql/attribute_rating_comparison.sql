SELECT attribute, value, count(DISTINCT business_id) AS business_count,
       count(review_id) AS review_count, avg(stars) AS avg_stars
FROM attribute_values LEFT JOIN known_reviews USING (business_id)
WHERE value IS NOT NULL
GROUP BY ALL
