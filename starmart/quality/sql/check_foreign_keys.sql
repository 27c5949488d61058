WITH used (relation, parent, missing_id) AS (
    SELECT 'review_business', 'business', business_id FROM raw_review
    UNION ALL SELECT 'checkin_business', 'business', business_id FROM raw_checkin
    UNION ALL SELECT 'tip_business', 'business', business_id FROM raw_tip
    UNION ALL SELECT 'review_user', 'user', user_id FROM raw_review
    UNION ALL SELECT 'tip_user', 'user', user_id FROM raw_tip
    UNION ALL SELECT 'friend_user', 'user', friend_id FROM friend_items
),
parents (parent, missing_id) AS (
    SELECT 'business', business_id FROM raw_business UNION ALL SELECT 'user', user_id FROM raw_user
)
SELECT relation, missing_id, count(*) AS row_count
FROM used ANTI JOIN parents USING (parent, missing_id)
WHERE missing_id IS NOT NULL
GROUP BY ALL
