WITH cells AS (
    SELECT 'raw_business' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_business) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_user' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_user) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_review' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_review) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_checkin' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_checkin) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL
    SELECT 'raw_tip' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM raw_tip) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
declared AS (
    SELECT 'raw_business' AS table_name, column_name, column_type FROM (DESCRIBE raw_business)
    UNION ALL
    SELECT 'raw_user' AS table_name, column_name, column_type FROM (DESCRIBE raw_user)
    UNION ALL
    SELECT 'raw_review' AS table_name, column_name, column_type FROM (DESCRIBE raw_review)
    UNION ALL
    SELECT 'raw_checkin' AS table_name, column_name, column_type FROM (DESCRIBE raw_checkin)
    UNION ALL
    SELECT 'raw_tip' AS table_name, column_name, column_type FROM (DESCRIBE raw_tip)
)
SELECT table_name, column_name,
       replace(lower(split_part(column_type, '(', 1)), 'varchar', 'string') AS data_type,
       count(cells.column_name) AS row_count, count(cells.column_name) - count(value) AS null_count,
       CASE WHEN column_type NOT LIKE 'STRUCT%' THEN count(DISTINCT value) END AS distinct_count
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, column_type
