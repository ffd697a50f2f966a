WITH headers AS (
    SELECT file_name, regexp_extract(file_name, '^network_metrics_([0-9]{8})\.csv$', 1) AS digits,
        ['tower_id', 'region', 'timestamp', 'signal_strength', 'data_volume_mb'] AS required,
        [trim(f, '"') FOR f IN regexp_extract_all(',' || header_line, ',("[^"]*"|[^,]*)', 1)] AS header_names
    FROM upload_files
),
examined AS (
    SELECT file_name,
        [n FOR n IN required IF NOT list_contains(header_names, n)] AS missing,
        [n FOR n IN header_names IF NOT list_contains(required, n) AND NOT starts_with(n, '_')] AS extra
    FROM headers
    WHERE digits <> '' AND header_names IS NOT NULL
)
SELECT file_name, if(digits <> '', 'PASS', 'FAIL') AS naming_status, try_strptime(digits, '%Y%m%d')::DATE AS run_date,
    CASE WHEN len(missing) > 0 THEN 'FAIL' WHEN len(extra) > 0 THEN 'WARN' WHEN len(extra) = 0 THEN 'PASS' END
        AS schema_status,
    CASE WHEN missing IS NOT NULL THEN coalesce(array_to_string(missing, ','), '') END AS missing_columns,
    CASE WHEN extra IS NOT NULL THEN coalesce(array_to_string(extra, ','), '') END AS extra_columns
FROM headers LEFT JOIN examined USING (file_name)
