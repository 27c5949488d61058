SELECT review_id, false AS is_new FROM raw_review
UNION
SELECT review_id, true FROM review_updates ANTI JOIN raw_review USING (review_id)
