WITH grid AS (
    SELECT region,
        unnest((SELECT generate_series(min(event_date), max(event_date), INTERVAL 1 DAY) FROM silver_rows))::DATE
            AS event_date
    FROM (SELECT DISTINCT region FROM silver_rows)
),
series AS (
    SELECT event_date, region, coalesce(sum(data_volume_mb), 0) AS volume_mb, count(tower_id) > 0 AS has_data
    FROM grid LEFT JOIN silver_rows USING (event_date, region)
    GROUP BY event_date, region
)
SELECT *, volume_mb / nullif(sum(volume_mb) OVER (PARTITION BY event_date), 0) AS network_share,
    sum(volume_mb) OVER (timeline ROWS 6 PRECEDING) AS trailing_7d_mb,
    volume_mb / nullif(lag(volume_mb, 7) OVER timeline, 0) AS week_ratio
FROM series
WINDOW timeline AS (PARTITION BY region ORDER BY event_date)
