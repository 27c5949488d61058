WITH versions AS (
    SELECT 'business' AS entity, business_id AS entity_id, name, city, delivered_at, update_id
    FROM (FROM business_updates UNION ALL BY NAME FROM raw_business)
    UNION ALL BY NAME
    SELECT 'user' AS entity, user_id AS entity_id, name, delivered_at, update_id
    FROM (FROM user_updates UNION ALL BY NAME FROM raw_user)
    UNION ALL BY NAME
    SELECT 'review' AS entity, review_id AS entity_id, business_id, user_id, stars, delivered_at, update_id
    FROM (FROM review_updates UNION ALL BY NAME FROM raw_review)
),
latest AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY entity, entity_id ORDER BY delivered_at DESC NULLS LAST, update_id DESC) = 1
),
alive AS (
    FROM latest l
    WHERE NOT EXISTS (
        FROM deletions d
        WHERE d.entity = l.entity AND d.entity_id = l.entity_id AND (l.delivered_at > d.delivered_at) IS NOT TRUE
    )
),
linked AS (
    FROM alive
    WHERE business_id IN (SELECT entity_id FROM alive WHERE entity = 'business')
      AND user_id IN (SELECT entity_id FROM alive WHERE entity = 'user')
),
ratings AS (
    SELECT entity, entity_id, count(*) AS review_count, avg(stars) AS avg_stars
    FROM (SELECT unnest(['business', 'user']) AS entity, unnest([business_id, user_id]) AS entity_id, stars FROM linked)
    GROUP BY ALL
)
SELECT entity, entity_id, name, city, coalesce(review_count, 0) AS review_count, avg_stars,
       CASE WHEN entity = 'business' THEN (SELECT count(*) FROM visit_items v WHERE v.business_id = a.entity_id) END
           AS visit_count
FROM alive a LEFT JOIN ratings USING (entity, entity_id)
WHERE entity <> 'review'
