SELECT business_id, name, categories, stars, city FROM raw_business
