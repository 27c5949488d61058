SELECT (row_number() OVER (ORDER BY review_id))::INTEGER AS position, * FROM raw_review QUALIFY position <= 20
