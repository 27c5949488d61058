SELECT DISTINCT business_id, month_start,
       count(*) OVER this_month AS review_count, avg(stars) OVER this_month AS avg_stars,
       avg(stars) OVER (so_far RANGE INTERVAL 11 MONTH PRECEDING) AS trailing_avg_stars,
       count(*) OVER so_far AS running_count, avg(stars) OVER so_far AS running_avg_stars
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start FROM known_reviews)
WHERE stars IS NOT NULL AND date IS NOT NULL
WINDOW this_month AS (PARTITION BY business_id, month_start),
       so_far AS (PARTITION BY business_id ORDER BY month_start)
