WITH parking AS (
    SELECT DISTINCT business_id, flag_value FROM dictionary_entries
    WHERE attribute = 'BusinessParking' AND flag_value
)
SELECT grouping(state) = 1 AS is_total, state, city,
       count(*) AS business_count, count(flag_value) AS parking_count
FROM raw_business LEFT JOIN parking USING (business_id)
GROUP BY GROUPING SETS ((state, city), ())
