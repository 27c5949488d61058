SELECT 'postal_code' AS level, state, city, postal_code, count(*) AS business_count FROM raw_business GROUP BY ALL
UNION ALL
SELECT 'city', state, city, NULL, count(*) FROM raw_business GROUP BY state, city
UNION ALL
SELECT 'state', state, NULL, NULL, count(*) FROM raw_business GROUP BY state
