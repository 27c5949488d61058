WITH spans AS (SELECT * FROM opening_hours WHERE open_minutes IS NOT NULL),
judged AS (
    SELECT business_id,
           EXISTS (
               SELECT 1 FROM spans s
               WHERE s.business_id = v.business_id AND (
                   s.weekday = isodow(visited_at) AND clock >= opens_minute AND clock < opens_minute + open_minutes
                   OR s.weekday = isodow(visited_at - INTERVAL 1 DAY) AND clock + 1440 < opens_minute + open_minutes
               )
           ) AS is_open,
           EXISTS (
               SELECT 1 FROM opening_hours h
               WHERE h.business_id = v.business_id AND h.weekday = isodow(visited_at) AND open_minutes IS NULL
           ) AS is_unreadable
    FROM (SELECT *, hour(visited_at) * 60 + minute(visited_at) AS clock FROM visit_items) v
    SEMI JOIN spans USING (business_id)
    WHERE visited_at IS NOT NULL
)
SELECT business_id, count(*) AS visit_count, count(*) FILTER (NOT is_open AND is_unreadable) AS unknown_count,
       count(*) FILTER (NOT is_open AND NOT is_unreadable) AS closed_count,
       closed_count / nullif(visit_count - unknown_count, 0) AS closed_share
FROM judged
GROUP BY business_id
