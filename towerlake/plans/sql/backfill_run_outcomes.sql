WITH files AS ({{daily_files}}), raw AS ({{landed_rows}}),
counts AS (
    SELECT _run_date, count(*) AS landed, count(*) FILTER (reason <> '') AS rejected,
        count(DISTINCT (tower, trim(region, ' '), seconds)) FILTER (reason = '') AS kept,
        bool_and(header_names @> ['tower_id', 'region', 'timestamp', 'signal_strength', 'data_volume_mb']) AS complete
    FROM ({{checked_rows}})
    GROUP BY ALL
),
calendar AS (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM files)
SELECT run_date,
    CASE WHEN file_name IS NULL THEN 'missing' WHEN landed IS NULL THEN 'empty' WHEN NOT complete THEN 'schema_failed'
         WHEN 10 * rejected > landed THEN 'gate_failed' ELSE 'published' END AS outcome,
    coalesce(landed, 0) AS landed_rows,
    CASE WHEN complete THEN rejected END AS rejected_rows,
    CASE WHEN outcome = 'published' THEN kept END AS kept_rows
FROM calendar LEFT JOIN files USING (run_date) LEFT JOIN counts USING (_run_date)
