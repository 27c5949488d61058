SELECT year(created_date)::INTEGER AS cohort_year, metric, unnest([50, 90, 99]) AS percentile,
       count(*) AS user_count
FROM user_profiles UNPIVOT (value FOR metric IN (friend_count, follower_count, review_count))
GROUP BY cohort_year, metric
