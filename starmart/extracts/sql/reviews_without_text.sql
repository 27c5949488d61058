SELECT * EXCLUDE (text) REPLACE (TRY_CAST(regexp_extract(trim(useful, ' '), '^[+-]?\d+$') AS BIGINT) AS useful)
FROM dated_reviews
