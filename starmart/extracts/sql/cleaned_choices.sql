SELECT business_id, attribute, written, value AS cleaned
FROM attribute_values
WHERE kind = 'choice' AND written IS NOT NULL
