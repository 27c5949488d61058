WITH daily AS (
    SELECT DISTINCT b.business_id, v.date
    FROM visit_items v LEFT JOIN raw_business b ON b.business_id = v.business_id
),
filled (table_name, row_count, names, counts) AS (
    SELECT 'dim_location', count(*), ['address', 'postal_code', 'city', 'state'],
           [count(address), count(postal_code), count(city), count(state)]
    FROM raw_business
    UNION ALL
    SELECT 'dim_business', count(*), ['stars'], [count(stars)] FROM raw_business
    UNION ALL
    SELECT 'dim_user', count(*),
           ['first_name', 'created_date', 'average_stars', 'follower_count', 'compliment_count', 'reaction_count'],
           [count(first_name), count(created_date), count(average_stars), count(follower_count),
            count(compliment_count), count(reaction_count)]
    FROM user_profiles
    UNION ALL
    SELECT 'fact_review', count(*), ['stars', 'date_key'], [count(stars), count(date)] FROM known_reviews
    UNION ALL
    SELECT 'fact_checkin', count(*), ['business_key', 'date_key'], [count(business_id), count(date)] FROM daily
)
SELECT table_name, unnest(names) AS column_name, row_count, row_count - unnest(counts) AS null_count FROM filled
