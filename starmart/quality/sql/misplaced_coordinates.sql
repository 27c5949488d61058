WITH located AS (
    SELECT *, lower(regexp_replace(trim(city, ' '), ' +', ' ', 'g')) AS normal_city,
           abs(latitude) <= 180 AND abs(longitude) <= 180 AS is_possible,
           count(*) FILTER (is_possible)
               OVER (PARTITION BY state, normal_city, floor(latitude), floor(longitude)) AS in_square
    FROM raw_business
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND city IS NOT NULL
),
placed AS (
    SELECT *, first_value(floor(latitude) + 0.5) OVER fullest AS north,
           first_value(floor(longitude) + 0.5) OVER fullest AS east
    FROM located
    WINDOW fullest AS (PARTITION BY state, normal_city ORDER BY in_square DESC, floor(latitude), floor(longitude))
    QUALIFY first_value(in_square) OVER fullest >= 3
)
SELECT business_id, state, city, latitude, longitude,
       is_possible AND abs(longitude - north) <= 2
           AND least(abs(latitude - east), 360 - abs(latitude - east)) <= 2 AS is_swapped
FROM placed
WHERE NOT is_possible OR abs(latitude - north) > 2 OR least(abs(longitude - east), 360 - abs(longitude - east)) > 2
