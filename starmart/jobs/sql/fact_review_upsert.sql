SELECT review_id, user_id, business_id,
       TRY_CAST(regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d') AS DATE) AS date, stars, cool, funny,
       TRY_CAST(regexp_extract(trim(useful, ' '), '^[+-]?\d+$') AS BIGINT) AS useful,
       CASE
           WHEN update_id IS NULL THEN 'kept'
           WHEN review_id IN (SELECT review_id FROM raw_review) THEN 'replaced'
           ELSE 'inserted'
       END AS status
FROM current_reviews
WHERE business_id IN (SELECT business_id FROM raw_business UNION SELECT business_id FROM business_updates)
  AND user_id IN (SELECT user_id FROM raw_user UNION SELECT user_id FROM user_updates)
