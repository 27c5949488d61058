SELECT business_id,
       len([x FOR x IN string_split(coalesce(date, ''), ',') IF trim(x, ' ') NOT IN ('', 'None')]) AS visit_count
FROM raw_checkin
