WITH raw AS (FROM bronze_rows), checked AS ({{checked_rows}}),
per_date AS MATERIALIZED (
    SELECT _run_date, _source_file, event_date, (strptime(_run_date, '%Y%m%d')::DATE - event_date)::INT AS days_late,
        count(*) AS row_count, count(DISTINCT tower) AS towers, sum(volume) AS volume_mb
    FROM checked
    WHERE reason = ''
    GROUP BY _run_date, _source_file, event_date
)
SELECT *, row_count / sum(row_count) OVER (PARTITION BY _run_date) AS upload_share
FROM per_date
