SELECT business_id FROM raw_business
