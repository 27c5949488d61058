WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY business_id) AS size
    FROM (SELECT DISTINCT business_id, user_id FROM known_reviews)
),
pairs AS (
    SELECT a.business_id, b.business_id AS other_id, count(*) AS shared_reviewers,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.business_id <> b.business_id
    GROUP BY a.business_id, b.business_id, a.size, b.size
    HAVING count(*) >= 2
)
SELECT *, (row_number() OVER (PARTITION BY business_id ORDER BY similarity DESC, other_id))::INTEGER AS rank
FROM pairs
QUALIFY rank <= 5
