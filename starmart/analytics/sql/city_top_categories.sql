WITH placed AS (
    SELECT business_id, state, city, count(*) OVER (PARTITION BY state, city) AS place_visits
    FROM visit_items JOIN raw_business USING (business_id)
)
SELECT state, city,
       (row_number() OVER (PARTITION BY state, city ORDER BY count(*) DESC, category))::INTEGER AS rank,
       category, count(*) AS visit_count, count(*) / place_visits AS visit_share
FROM placed JOIN (SELECT DISTINCT * FROM category_items) USING (business_id)
GROUP BY state, city, category, place_visits
QUALIFY rank <= 5
