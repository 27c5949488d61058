SELECT business_id, address AS street, postal_code, city, state FROM raw_business
