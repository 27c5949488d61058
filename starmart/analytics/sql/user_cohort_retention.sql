WITH cohorts AS (
    SELECT user_id, year(member_since)::INTEGER AS cohort_year,
           count(*) OVER (PARTITION BY year(member_since)) AS cohort_size
    FROM dated_users
)
SELECT cohort_year, (year(date) - cohort_year)::INTEGER AS years_since, count(DISTINCT user_id) AS active_users,
       cohort_size, count(DISTINCT user_id) / cohort_size AS retention
FROM (SELECT user_id, date FROM known_reviews UNION ALL SELECT user_id, date FROM known_tips)
JOIN cohorts USING (user_id)
WHERE year(date) >= cohort_year
GROUP BY cohort_year, years_since, cohort_size
