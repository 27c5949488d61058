SELECT business_id, attribute, written, value = 'True' AS cleaned
FROM attribute_values
WHERE kind = 'flag' AND written IS NOT NULL
