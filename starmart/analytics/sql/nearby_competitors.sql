WITH located AS (
    SELECT business_id, radians(latitude) AS north, radians(longitude) AS east
    FROM raw_business
    WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
listed AS (SELECT * FROM located JOIN category_items USING (business_id)),
pairs AS (
    SELECT DISTINCT a.business_id, b.business_id AS other_id,
           2 * 6371000 * asin(least(1, sqrt(
               sin((a.north - b.north) / 2) ** 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ** 2
           ))) AS metres
    FROM listed a JOIN listed b USING (category)
    WHERE a.business_id <> b.business_id AND metres <= 500
)
SELECT business_id, count(other_id) AS competitor_count, min(metres) AS nearest_metres
FROM located LEFT JOIN pairs USING (business_id)
GROUP BY ALL
