SELECT state, year, grouping(state, year)::INTEGER AS grouping_id, count(*) AS review_count, avg(stars) AS avg_stars
FROM (
    SELECT state, year(date)::INTEGER AS year, r.stars FROM known_reviews r JOIN raw_business USING (business_id)
)
GROUP BY CUBE (state, year)
HAVING count(*) > 0
