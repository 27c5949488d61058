SELECT state, city, count(DISTINCT category) AS category_count
FROM raw_business LEFT JOIN category_items USING (business_id)
GROUP BY ALL
