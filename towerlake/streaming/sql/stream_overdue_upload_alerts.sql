WITH clock AS (SELECT TIMESTAMPTZ '2024-04-28 12:00:00+00' AS now),
expected AS (
    SELECT day::DATE AS run_date, day::TIMESTAMPTZ + INTERVAL 34 HOURS AS deadline_at, now
    FROM clock, generate_series(DATE '2024-04-05', DATE '2024-04-28', INTERVAL 1 DAY) AS days(day)
),
arrived AS (
    SELECT run_date, file_name, CASE WHEN header_line IS NOT NULL THEN arrived_at END AS resolved_at
    FROM ({{daily_files}}), clock
    WHERE arrived_at <= now
)
SELECT run_date, deadline_at,
    CASE WHEN resolved_at IS NOT NULL THEN 'resolved' WHEN file_name IS NULL THEN 'missing' ELSE 'zero_bytes' END AS status,
    resolved_at, (epoch_us(coalesce(resolved_at, now)) - epoch_us(deadline_at)) // 1000000 AS overdue_seconds
FROM expected LEFT JOIN arrived USING (run_date)
WHERE deadline_at < coalesce(resolved_at, now)
