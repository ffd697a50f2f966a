WITH cells AS (
    SELECT _run_date,
        unnest(['tower_id', 'region', 'timestamp', 'signal_strength', 'data_volume_mb']) AS column_name,
        unnest([tower_id, region, "timestamp", signal_strength, data_volume_mb]) AS content
    FROM bronze_rows
),
parsed AS (
    SELECT *,
        CASE column_name
            WHEN 'region' THEN NULL
            WHEN 'tower_id' THEN try_cast(regexp_extract(content, {{integer_pattern}}, 1) AS INT)
            WHEN 'timestamp' THEN try_cast(regexp_extract(content, {{integer_pattern}}, 1) AS BIGINT)
            ELSE try_cast(regexp_extract(content, {{number_pattern}}, 1) AS DOUBLE) END AS any_number,
        CASE WHEN isfinite(any_number) THEN any_number END AS number
    FROM cells
)
SELECT _run_date, column_name, count(*) AS row_count, count(*) - count(content) AS null_rows,
    count(content) FILTER (if(column_name = 'region', trim(content, ' ') = '', number IS NULL)) AS unreadable_rows,
    count(DISTINCT content) AS distinct_values, max(length(content))::INT AS max_length,
    min(number) AS min_value, max(number) AS max_value
FROM parsed
GROUP BY _run_date, column_name
