WITH landed AS ({{bronze_ingest}}),
stored AS (
    SELECT *, true AS is_new FROM landed
    UNION ALL BY NAME
    SELECT *, false AS is_new FROM bronze_rows ANTI JOIN landed USING (_run_date)
),
previous AS (SELECT _run_date, count(*) AS old_rows FROM bronze_rows GROUP BY ALL)
SELECT _run_date,
    CASE WHEN NOT is_new THEN 'kept' WHEN old_rows IS NULL THEN 'added' ELSE 'replaced' END AS origin,
    count(*) AS row_count,
    coalesce(old_rows, 0) AS previous_rows,
    count(DISTINCT [tower_id, region, "timestamp", signal_strength, data_volume_mb]) AS distinct_rows,
    sum(length(concat(tower_id, region, "timestamp", signal_strength, data_volume_mb)))::BIGINT AS text_length
FROM stored LEFT JOIN previous USING (_run_date)
GROUP BY _run_date, is_new, old_rows
