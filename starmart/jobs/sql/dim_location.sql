SELECT business_id, address, postal_code, state, city FROM raw_business
