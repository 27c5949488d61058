SELECT business_id, attribute, written, TRY_CAST(value AS INTEGER) AS cleaned
FROM attribute_values
WHERE kind = 'price' AND written IS NOT NULL
