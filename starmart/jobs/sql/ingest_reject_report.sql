SELECT source, outcome, count(*) AS line_count FROM line_outcomes GROUP BY ALL
