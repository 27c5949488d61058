WITH RECURSIVE matches AS (
    SELECT unnest([business_a, business_b]) AS one_id, unnest([business_b, business_a]) AS other_id
    FROM duplicate_pairs
),
reachable AS (
    SELECT business_id, business_id AS one_id FROM raw_business
    UNION
    SELECT business_id, other_id FROM reachable JOIN matches USING (one_id)
),
shops AS (SELECT business_id, min(one_id) AS survivor_id FROM reachable GROUP BY ALL),
counted AS (
    SELECT business_id, 'listing' AS kind, NULL::DATE AS date FROM raw_business
    UNION ALL SELECT business_id, 'review', NULL FROM known_reviews
    UNION ALL SELECT business_id, 'tip', NULL FROM known_tips
    UNION ALL SELECT business_id, 'visit', date FROM visit_items
)
FROM shops JOIN (
    SELECT survivor_id, count(*) FILTER (kind = 'listing') AS listing_count,
           count(*) FILTER (kind = 'review') AS review_count, count(*) FILTER (kind = 'tip') AS tip_count,
           count(*) FILTER (kind = 'visit') AS visit_count, count(DISTINCT date) AS visit_days
    FROM counted JOIN shops USING (business_id)
    GROUP BY ALL
) USING (survivor_id)
