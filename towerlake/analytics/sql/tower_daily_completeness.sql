WITH grid AS (
    SELECT tower_id, if(report_interval_s > 0, report_interval_s, 900) AS interval_s,
        unnest((SELECT list(DISTINCT event_date) FROM silver_rows)) AS event_date
    FROM tower_master
)
SELECT tower_id, event_date, ceil(86400 / interval_s)::INT AS expected_slots,
    count(DISTINCT (unix_timestamp - epoch(event_date)::BIGINT) // interval_s)::INT AS reported_slots,
    reported_slots / expected_slots AS completeness, count(unix_timestamp) AS measurement_count
FROM grid LEFT JOIN silver_rows USING (tower_id, event_date)
GROUP BY tower_id, event_date, interval_s
