SELECT year, was_elite, count(*) AS review_count, count(DISTINCT user_id) AS reviewer_count,
       avg(stars) AS avg_stars, avg(useful::DOUBLE) AS avg_useful
FROM (
    SELECT *, year(date)::INTEGER AS year,
           EXISTS (SELECT 1 FROM elite_items e WHERE e.user_id = r.user_id AND e.year = year(r.date)) AS was_elite
    FROM known_reviews r
    WHERE date IS NOT NULL
)
GROUP BY ALL
