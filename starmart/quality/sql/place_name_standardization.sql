SELECT state, city, business_count,
       first_value(city) OVER (same_city ORDER BY business_count DESC, city) AS standard_city,
       (sum(business_count) OVER same_city)::BIGINT AS city_business_count
FROM (SELECT state, city, count(*) AS business_count FROM raw_business WHERE city IS NOT NULL GROUP BY ALL)
WINDOW same_city AS (PARTITION BY state, lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g')))
