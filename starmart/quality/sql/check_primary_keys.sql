SELECT table_name, key_value, count(*) AS copies
FROM (
    SELECT 'business' AS table_name, business_id AS key_value FROM raw_business
    UNION ALL SELECT 'business', business_id FROM business_updates
    UNION ALL SELECT 'user', user_id FROM raw_user
    UNION ALL SELECT 'user', user_id FROM user_updates
    UNION ALL SELECT 'review', review_id FROM raw_review
    UNION ALL SELECT 'review', review_id FROM review_updates
    UNION ALL SELECT 'checkin', business_id FROM raw_checkin
)
GROUP BY ALL
HAVING count(*) > 1 OR key_value IS NULL
