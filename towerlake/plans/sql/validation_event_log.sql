WITH raw AS (FROM bronze_rows), {{gate_steps}},
uploads AS (
    SELECT _run_date, bool_and(regexp_full_match(_source_file, 'network_metrics_[0-9]{8}\.csv')) AS well_named,
        count(*) AS total, count(*) FILTER (reason <> '') AS rejected
    FROM checked
    GROUP BY ALL
),
passed AS (SELECT * FROM valid SEMI JOIN accepted USING (_run_date)),
warnings (_run_date, check_name, found, total) AS (
    SELECT _run_date, 'row_checks', rejected, total FROM uploads WHERE well_named
    UNION ALL
    SELECT _run_date, 'duplicates', count(*) - count(DISTINCT (tower, region, seconds)), NULL
    FROM passed GROUP BY _run_date
    UNION ALL
    SELECT _run_date, 'tower_region_consistency', count(*) FILTER (regions > 1), NULL
    FROM (SELECT _run_date, tower, count(DISTINCT region) AS regions FROM passed GROUP BY ALL) GROUP BY _run_date
    UNION ALL
    SELECT _run_date, 'volume_anomaly_zscore', count(*) FILTER (flag), NULL FROM passed GROUP BY _run_date
)
SELECT _run_date AS run_date, check_name, if(found = 0, 'PASS', 'WARN') AS status, '' AS reason, found,
    total AS total_rows
FROM warnings
UNION ALL
SELECT _run_date, 'file_naming', if(well_named, 'PASS', 'FAIL'), '', NULL, NULL FROM uploads
UNION ALL
SELECT _run_date, 'schema_columns', 'PASS', '', NULL, NULL FROM uploads WHERE well_named
UNION ALL
SELECT _run_date, 'rejected_fraction', 'FAIL', '', NULL, NULL FROM uploads WHERE well_named AND 10 * rejected > total
UNION ALL
SELECT _run_date, 'row_checks', 'REJECTED', reason, count(*), NULL
FROM checked JOIN uploads USING (_run_date)
WHERE well_named AND reason <> ''
GROUP BY _run_date, reason
