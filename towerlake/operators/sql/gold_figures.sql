-- The figures of both gold tables, as aggregates over silver rows.
round(sum(data_volume_mb), 2) AS total_data_volume_mb,
{{rounded_mean_signal}} AS avg_signal_strength,
count(*) AS measurement_count,
count(DISTINCT tower_id) AS active_towers
