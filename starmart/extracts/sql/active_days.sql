SELECT date FROM visit_items UNION SELECT date FROM dated_reviews UNION SELECT date FROM typed_tips
