SELECT source, member.key AS field,
       CASE
           WHEN member.type = 'VARCHAR' THEN 'string'
           WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
           ELSE lower(member.type)
       END AS kind,
       count(*) AS line_count
FROM line_objects, json_each(object) AS member
GROUP BY ALL
