SELECT attribute AS column_name, written AS value, count(*) AS row_count FROM attribute_texts GROUP BY ALL
