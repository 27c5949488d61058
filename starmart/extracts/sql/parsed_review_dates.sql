SELECT review_id, r.date AS time_text, d.date FROM raw_review r JOIN dated_reviews d USING (review_id)
