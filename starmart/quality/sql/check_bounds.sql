WITH sizes (column_name, size) AS (
    SELECT unnest(['address', 'postal_code', 'city', 'state', 'categories']),
           unnest([length(address), length(postal_code), length(city), length(state), length(categories)])
    FROM raw_business
    UNION ALL
    SELECT unnest(['first_name', 'follower_count', 'compliment_count', 'reaction_count']),
           unnest([length(first_name), follower_count, compliment_count, reaction_count])
    FROM user_profiles
),
limits (table_name, column_name, highest) AS (
    VALUES ('dim_location', 'address', 200), ('dim_location', 'postal_code', 20), ('dim_location', 'city', 50),
           ('dim_location', 'state', 70), ('dim_business', 'categories', 128), ('dim_user', 'first_name', 70),
           ('dim_user', 'follower_count', 2147483647), ('dim_user', 'compliment_count', 2147483647),
           ('dim_user', 'reaction_count', 2147483647)
)
SELECT table_name, column_name,
       count(*) FILTER (size NOT BETWEEN -2147483648 AND highest) AS violation_count, max(size) AS largest
FROM limits LEFT JOIN sizes USING (column_name)
GROUP BY ALL
