SELECT source,
       CASE
           WHEN b.business_id IS NULL AND u.user_id IS NULL THEN 'unknown_both'
           WHEN b.business_id IS NULL THEN 'unknown_business'
           WHEN u.user_id IS NULL THEN 'unknown_user'
           ELSE 'loaded'
       END AS outcome,
       count(*) AS row_count, count(*) - count(date) AS undated_count
FROM (
    SELECT 'review' AS source, business_id, user_id, date FROM dated_reviews
    UNION ALL
    SELECT 'tip', business_id, user_id, date FROM typed_tips
) written
LEFT JOIN raw_business b ON b.business_id = written.business_id
LEFT JOIN raw_user u ON u.user_id = written.user_id
GROUP BY ALL
