WITH described AS (
    SELECT state, city, business_id, name, stars,
           business_id IN (
               SELECT business_id FROM dictionary_entries WHERE attribute = 'BusinessParking' AND flag_value
           ) AS has_parking,
           (SELECT list(category) FROM category_items c WHERE c.business_id = b.business_id) AS categories,
           (SELECT count(*) FROM visit_items v WHERE v.business_id = b.business_id) AS visits,
           (SELECT list(user_id) FROM known_reviews r WHERE r.business_id = b.business_id) AS writers
    FROM raw_business b
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY state, city
        ORDER BY CASE WHEN NOT isnan(stars) THEN stars END DESC NULLS LAST, len(writers) DESC NULLS LAST, business_id
    ) AS rank
    FROM described
)
SELECT state, city, count(*) AS business_count, count(*) FILTER (has_parking) AS parking_count,
       len(list_distinct(flatten(list(categories)))) AS category_count, sum(visits)::BIGINT AS visit_count,
       len(list_distinct(flatten(list(writers)))) AS reviewer_count,
       any_value(business_id) FILTER (rank = 1) AS best_business_id,
       any_value(name) FILTER (rank = 1) AS best_business_name
FROM ranked
GROUP BY state, city
