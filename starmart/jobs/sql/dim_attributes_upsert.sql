raw_business AS (
    FROM (FROM business_updates UNION ALL BY NAME FROM main.raw_business)
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY delivered_at DESC NULLS LAST, update_id DESC) = 1
)

SELECT * EXCLUDE listed, coalesce(listed, []) AS categories, 1 / len(listed) AS category_weight
FROM typed_attributes LEFT JOIN (
    SELECT business_id, list_sort(list(DISTINCT category)) AS listed FROM category_items GROUP BY ALL
) USING (business_id)
