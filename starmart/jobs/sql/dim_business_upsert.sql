WITH latest AS (
    SELECT *, struct_pack(name, categories, stars, address, postal_code, city, state) AS merged
    FROM (SELECT * FROM business_updates UNION ALL BY NAME SELECT * FROM raw_business)
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY delivered_at DESC NULLS LAST, update_id DESC) = 1
),
exported AS (
    SELECT business_id, struct_pack(name, categories, stars, address, postal_code, city, state) AS original
    FROM raw_business
)
SELECT business_id, unnest(merged),
       CASE
           WHEN original IS NULL THEN 'inserted'
           WHEN original IS DISTINCT FROM merged THEN 'updated'
           ELSE 'unchanged'
       END AS status
FROM latest LEFT JOIN exported USING (business_id)
