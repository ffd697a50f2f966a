WITH compared AS (
    SELECT tower_id, region, unix_timestamp, data_volume_mb, is_volume_anomaly,
        count(*) OVER past AS baseline_rows, avg(data_volume_mb) OVER past AS baseline_mean_mb,
        CASE WHEN min(data_volume_mb) OVER past < max(data_volume_mb) OVER past
             THEN (data_volume_mb - baseline_mean_mb) / stddev_samp(data_volume_mb) OVER past END AS z_score
    FROM silver_rows
    WINDOW past AS (
        PARTITION BY tower_id ORDER BY event_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT * FROM compared WHERE abs(z_score) > 3
