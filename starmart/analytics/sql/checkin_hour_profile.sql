SELECT category, isodow(visited_at)::INTEGER AS weekday, hour(visited_at)::INTEGER AS hour,
       count(*) AS visit_count, count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM visit_items JOIN (SELECT DISTINCT * FROM category_items) USING (business_id)
WHERE visited_at IS NOT NULL
GROUP BY 1, 2, 3
