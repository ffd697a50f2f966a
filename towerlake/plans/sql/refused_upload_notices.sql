WITH refused AS (
    SELECT file_name, run_date, coalesce(outcome, 'misnamed') AS cause,
        CASE WHEN outcome = 'schema_failed' THEN missing_columns END AS missing_columns,
        CASE WHEN outcome = 'gate_failed' THEN landed_rows END AS total_rows,
        CASE WHEN outcome = 'gate_failed' THEN rejected_rows END AS rejected_rows,
        CASE WHEN outcome = 'gate_failed' THEN 0.1::DOUBLE END AS threshold
    FROM ({{upload_file_checks}}) LEFT JOIN ({{backfill_run_outcomes}}) USING (run_date)
    WHERE outcome IS DISTINCT FROM 'published'
)
SELECT *, file_name || CASE cause
    WHEN 'misnamed' THEN ' does not follow the naming convention'
    WHEN 'empty' THEN ' is empty'
    WHEN 'schema_failed' THEN ' is missing required columns: ' || missing_columns
    ELSE ' has ' || rejected_rows || ' of ' || total_rows || ' rows rejected, over the limit of 10%' END AS message
FROM refused
