WITH used AS (
    SELECT unnest(['business', 'user']) AS parent, unnest([business_id, user_id]) AS id
    FROM (SELECT business_id, user_id FROM raw_review UNION ALL SELECT business_id, user_id FROM raw_tip)
),
known (parent, id) AS (
    SELECT 'business', business_id FROM raw_business UNION ALL SELECT 'user', user_id FROM raw_user
)
SELECT missing.parent, missing.id AS missing_id, min(known.id) AS likely_id, count(*) AS row_count
FROM (SELECT * FROM used ANTI JOIN known USING (parent, id)) missing
JOIN known ON known.parent = missing.parent AND lower(known.id) = lower(missing.id)
GROUP BY ALL
HAVING count(DISTINCT known.id) = 1
