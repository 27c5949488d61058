SELECT DISTINCT date FROM visit_items
