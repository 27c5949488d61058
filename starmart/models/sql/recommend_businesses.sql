SELECT user_id,
       unnest(generate_series(1, least(
           10,
           (SELECT count(*) FROM raw_business WHERE is_open = 1) - count(DISTINCT business_id) FILTER (is_open = 1)
       )))::INTEGER AS rank
FROM known_reviews JOIN raw_business USING (business_id)
WHERE date < DATE '2021-01-01'
GROUP BY user_id
