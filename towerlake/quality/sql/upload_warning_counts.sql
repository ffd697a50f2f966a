SELECT run_date AS _run_date,
    max(found) FILTER (check_name = 'duplicates') AS duplicate_rows,
    max(found) FILTER (check_name = 'tower_region_consistency') AS towers_in_multiple_regions,
    max(found) FILTER (check_name = 'volume_anomaly_zscore') AS anomalous_rows
FROM ({{validation_event_log}})
GROUP BY run_date
HAVING bool_and(status <> 'FAIL')
