SELECT year(date)::INTEGER AS year,
       (3 - grouping(state) - grouping(city) - grouping(postal_code))::INTEGER AS depth,
       state, city, postal_code, count(*) AS visit_count, count(DISTINCT business_id) AS business_count
FROM visit_items JOIN raw_business USING (business_id)
WHERE date IS NOT NULL
GROUP BY year(date), ROLLUP (state, city, postal_code)
