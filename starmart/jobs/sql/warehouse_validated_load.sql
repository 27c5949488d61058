SELECT * FROM judged_rows WHERE reason IS NOT NULL
