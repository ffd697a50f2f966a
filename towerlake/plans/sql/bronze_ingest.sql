SELECT tower_id, region, "timestamp", signal_strength, data_volume_mb, _source_file, _run_date
FROM ({{landed_rows}})
