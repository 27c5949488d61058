SELECT business_id, date_trunc('month', date)::DATE AS month_start,
       count(*) FILTER (kind = 'visit') AS visit_count, count(*) FILTER (kind = 'review') AS review_count,
       count(*) FILTER (kind = 'tip') AS tip_count, avg(stars) AS avg_stars
FROM (
    SELECT 'review' AS kind, business_id, date, stars FROM known_reviews
    UNION ALL SELECT 'tip', business_id, date, NULL FROM known_tips
    UNION ALL SELECT 'visit', business_id, date, NULL FROM visit_items SEMI JOIN raw_business USING (business_id)
)
WHERE date IS NOT NULL
GROUP BY ALL
