SELECT ['city_year', 'city', 'state', 'total'][1 + grouping(state) + grouping(city) + grouping(year)] AS level,
       state, city, year, count(*) AS review_count
FROM (SELECT state, city, year(date)::INTEGER AS year FROM known_reviews JOIN raw_business USING (business_id))
WHERE year IS NOT NULL
GROUP BY ROLLUP (state, city, year)
HAVING count(*) > 0
