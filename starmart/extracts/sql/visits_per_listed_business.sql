SELECT business_id, date, count(*) AS visit_count FROM visit_items GROUP BY ALL
