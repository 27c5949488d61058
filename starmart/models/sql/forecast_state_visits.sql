WITH placed AS (SELECT state, date FROM visit_items JOIN raw_business USING (business_id)),
months AS (
    SELECT state, unnest(generate_series(1, 12))::INTEGER AS month
    FROM (SELECT DISTINCT state FROM placed WHERE state IS NOT NULL AND year(date) < 2021)
)
SELECT m.state, m.month, count(p.date) AS actual_visits
FROM months m LEFT JOIN placed p ON p.state = m.state AND year(p.date) = 2021 AND month(p.date) = m.month
GROUP BY ALL
