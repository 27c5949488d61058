SELECT strftime(date, '%Y%m%d')::BIGINT AS date_key, date,
       year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS day,
       week(date)::INTEGER AS week, isoyear(date)::INTEGER AS week_year
FROM (SELECT date FROM visit_items UNION SELECT date FROM known_reviews)
WHERE date IS NOT NULL
