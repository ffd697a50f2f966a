WITH steps AS (
    SELECT tower_id, unix_timestamp AS later,
        lag(unix_timestamp) OVER (PARTITION BY tower_id ORDER BY unix_timestamp) AS earlier,
        if(report_interval_s > 0, report_interval_s, 900) AS interval_s
    FROM silver_rows LEFT JOIN tower_master USING (tower_id)
)
SELECT tower_id, to_timestamp(earlier) AS last_seen_at, to_timestamp(later) AS next_seen_at, interval_s,
    later - earlier AS gap_seconds, (later - earlier) // interval_s - 1 AS missed_reports
FROM steps
WHERE later - earlier >= 2 * interval_s::BIGINT
