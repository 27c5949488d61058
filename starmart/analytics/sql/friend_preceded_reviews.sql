WITH forerunners AS (
    SELECT own.review_id, earlier.user_id AS friend_id, earlier.stars AS friend_stars
    FROM known_reviews own
    JOIN friend_arcs arc ON arc.user_id = own.user_id
    JOIN known_reviews earlier
      ON earlier.user_id = arc.friend_id AND earlier.business_id = own.business_id AND earlier.date < own.date
)
SELECT review_id, count(DISTINCT friend_id) AS earlier_friends, avg(friend_stars) AS friend_avg_stars
FROM known_reviews LEFT JOIN forerunners USING (review_id)
WHERE date IS NOT NULL
GROUP BY ALL
