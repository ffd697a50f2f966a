WITH pauses AS (
    SELECT *, unix_timestamp - lag(unix_timestamp) OVER (PARTITION BY tower_id ORDER BY unix_timestamp) AS pause
    FROM silver_rows
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 6 * 3600) OVER (PARTITION BY tower_id ORDER BY unix_timestamp) AS spell
    FROM pauses
)
SELECT tower_id, min(event_ts) AS started_at, max(event_ts) AS last_seen_at, count(*) AS measurement_count,
    sum(data_volume_mb) AS volume_mb,
    max(unix_timestamp) >= (SELECT max(unix_timestamp) FROM silver_rows) - 6 * 3600 AS is_open
FROM numbered
GROUP BY tower_id, spell
