SELECT event_date, region, count(*) FILTER (is_volume_anomaly) AS anomalous_measurements,
    sum(data_volume_mb) FILTER (is_volume_anomaly) AS anomalous_volume_mb,
    coalesce(sum(data_volume_mb) FILTER (NOT is_volume_anomaly), 0) AS regular_volume_mb,
    anomalous_volume_mb / nullif(sum(data_volume_mb), 0) AS anomalous_share,
    first(tower_id ORDER BY data_volume_mb DESC, tower_id) FILTER (is_volume_anomaly) AS top_tower_id,
    max(data_volume_mb) FILTER (is_volume_anomaly) AS top_volume_mb
FROM silver_rows
GROUP BY event_date, region
HAVING bool_or(is_volume_anomaly)
