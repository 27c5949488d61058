WITH counted AS (
    SELECT state, city, business_id, name, stars,
           (SELECT count(*) FROM known_reviews r WHERE r.business_id = b.business_id) AS review_count
    FROM raw_business b
)
SELECT *, (row_number() OVER best)::INTEGER AS rank
FROM counted
WINDOW best AS (
    PARTITION BY state, city
    ORDER BY CASE WHEN NOT isnan(stars) THEN stars END DESC NULLS LAST, review_count DESC, business_id
)
QUALIFY rank <= 3
