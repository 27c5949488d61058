SELECT b.business_id, b.review_count AS declared_count, b.stars AS declared_stars,
       count(u.user_id) AS loaded_count, count(r.review_id) - count(u.user_id) AS dropped_count,
       avg(r.stars) FILTER (u.user_id IS NOT NULL) AS loaded_stars,
       b.review_count - count(u.user_id) AS count_gap
FROM raw_business b
LEFT JOIN raw_review r ON r.business_id = b.business_id
LEFT JOIN raw_user u ON u.user_id = r.user_id
GROUP BY b.business_id, b.review_count, b.stars
