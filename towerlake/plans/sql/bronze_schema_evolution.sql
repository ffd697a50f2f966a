WITH cells AS (SELECT *, unnest(list_distinct(header_names)) AS column_name FROM ({{landed_rows}})),
drifted AS (
    SELECT _run_date, column_name, nullif(fields[list_position(header_names, column_name)], '') AS content
    FROM cells
    WHERE column_name NOT IN ('tower_id', 'region', 'timestamp', 'signal_strength', 'data_volume_mb')
      AND NOT starts_with(column_name, '_')
)
SELECT _run_date, column_name, count(*) AS row_count, count(content) AS filled_rows,
    count(DISTINCT content) AS distinct_values, min(_run_date) OVER (PARTITION BY column_name) AS first_run_date
FROM drifted
GROUP BY _run_date, column_name
