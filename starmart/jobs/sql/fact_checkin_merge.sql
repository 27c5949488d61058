SELECT b.business_id, v.date, count(*) AS visit_count, count(*) FILTER (is_added) AS added_count
FROM (
    SELECT business_id, date, false AS is_added FROM visit_items
    UNION ALL
    SELECT business_id, TRY_CAST(regexp_extract(time_text, '^\d{4}-\d\d-\d\d') AS DATE), true
    FROM delivered_visits
) v
LEFT JOIN raw_business b ON b.business_id = v.business_id
GROUP BY ALL
