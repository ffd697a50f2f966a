WITH report_lines AS (
    SELECT 'hourly' AS report, * FROM ({{gold_region_hourly_metrics}})
    UNION ALL BY NAME
    SELECT 'daily' AS report, * FROM ({{gold_region_daily_summary}})
)
SELECT event_date, report,
    (row_number() OVER (PARTITION BY event_date, report ORDER BY event_hour, region))::INT AS line_number,
    * EXCLUDE (event_date, report)
FROM report_lines
QUALIFY line_number <= if(report = 'hourly', 12, 20)
