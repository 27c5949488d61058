WITH written AS (
    SELECT review_id, business_id,
           try_strptime(
               regexp_extract(trim(date, ' '), '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$'), '%Y-%m-%d %H:%M:%S'
           ) AS written_at
    FROM latest_reviews
),
records AS (
    SELECT 'update' AS origin, * FROM business_updates
    UNION ALL BY NAME
    SELECT 'export' AS origin, '-infinity'::TIMESTAMP AS delivered_at, * FROM raw_business
)
SELECT review_id, w.business_id, written_at, coalesce(origin, 'none') AS origin,
       name AS business_name, city, stars AS business_stars
FROM written w LEFT JOIN records r ON r.business_id = w.business_id AND r.delivered_at <= w.written_at
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY delivered_at DESC, update_id DESC) = 1
