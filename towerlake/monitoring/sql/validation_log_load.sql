SELECT * EXCLUDE (line_text)
FROM (SELECT * EXCLUDE (line_id), count(*) AS copies FROM ({{log_details}}) GROUP BY ALL)
