-- The non-blank lines of the daily files, split into fields and matched to their own file's header.
SELECT
    nullif(fields[list_position(header_names, 'tower_id')], '') AS tower_id,
    nullif(fields[list_position(header_names, 'region')], '') AS region,
    nullif(fields[list_position(header_names, 'timestamp')], '') AS "timestamp",
    nullif(fields[list_position(header_names, 'signal_strength')], '') AS signal_strength,
    nullif(fields[list_position(header_names, 'data_volume_mb')], '') AS data_volume_mb,
    file_name AS _source_file, arrived_at AS _ingested_at, _run_date, header_names, fields
FROM (
    SELECT *,
        [trim(f, '"') FOR f IN regexp_extract_all(',' || header_line, ',("[^"]*"|[^,]*)', 1)] AS header_names,
        [trim(f, '"') FOR f IN regexp_extract_all(',' || line_text, ',("[^"]*"|[^,]*)', 1)] AS fields
    FROM ({{daily_files}}) JOIN upload_lines USING (file_name)
    WHERE header_line IS NOT NULL AND trim(line_text, ' ') <> ''
)
