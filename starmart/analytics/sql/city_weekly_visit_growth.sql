WITH placed AS (
    SELECT state, city, date_trunc('week', date) AS monday, 1 AS visits
    FROM visit_items JOIN raw_business USING (business_id)
    WHERE date IS NOT NULL
),
all_weeks AS (
    SELECT state, city, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday, 0 AS visits
    FROM placed
    GROUP BY state, city
)
SELECT state, city, monday::DATE AS week_start, sum(visits)::BIGINT AS visit_count,
       lag(visit_count) OVER (PARTITION BY state, city ORDER BY monday) AS previous_count,
       (visit_count - previous_count) / nullif(previous_count, 0) AS growth
FROM (SELECT * FROM placed UNION ALL SELECT * FROM all_weeks)
GROUP BY state, city, monday
