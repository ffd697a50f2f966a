WITH report_lines AS (
    SELECT 'region_hourly_metrics' AS report, * FROM ({{gold_region_hourly_metrics}})
    UNION ALL BY NAME
    SELECT 'region_daily_summary' AS report, * FROM ({{gold_region_daily_summary}})
)
SELECT 'reports/' || strftime(event_date, '%Y%m%d') || '/' || report || '.csv' AS report_path,
    row_number() OVER (PARTITION BY event_date, report ORDER BY event_hour, region) AS line_number,
    * EXCLUDE (report, event_date)
FROM report_lines
