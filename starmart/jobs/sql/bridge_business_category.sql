SELECT business_id, category, 1 / count(*) OVER (PARTITION BY business_id) AS weight
FROM (SELECT DISTINCT * FROM category_items)
