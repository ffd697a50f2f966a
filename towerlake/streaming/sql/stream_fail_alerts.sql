WITH logged AS ({{log_events}}),
failed AS (
    SELECT run_date, check_name, count(DISTINCT logged_at) AS failures, min(logged_at) AS first_failed_at,
        max(logged_at) AS last_failed_at
    FROM logged
    WHERE status = 'FAIL'
    GROUP BY ALL
)
SELECT *, (
    SELECT min(logged_at) FROM logged l
    WHERE l.run_date = f.run_date AND l.check_name = 'volume_anomaly_zscore' AND l.logged_at > f.last_failed_at
) AS resolved_at
FROM failed f
