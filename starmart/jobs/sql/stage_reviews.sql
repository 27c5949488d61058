SELECT * FROM dated_reviews
