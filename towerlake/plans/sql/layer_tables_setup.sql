WITH hourly AS ({{gold_region_hourly_metrics}}), daily AS ({{gold_region_daily_summary}}),
layers (table_name, row_count, filled, definitions) AS (
    SELECT 'bronze', count(*), [count(tower_id), count(region), count("timestamp"), count(signal_strength),
            count(data_volume_mb)],
        ['tower_id string', 'region string', 'timestamp string', 'signal_strength string', 'data_volume_mb string',
         '_source_file string', '_ingested_at timestamp', '_run_date string']
    FROM bronze_rows
    UNION ALL
    SELECT 'silver', count(*), [],
        ['tower_id bigint', 'region string', 'unix_timestamp bigint', 'signal_strength double',
         'data_volume_mb double', 'is_volume_anomaly boolean', 'event_ts timestamp', 'event_hour int',
         '_source_file string', '_ingested_at timestamp', 'event_date date']
    FROM silver_rows
    UNION ALL
    SELECT 'region_hourly_metrics', count(*), [],
        ['event_hour int', 'region string', 'total_data_volume_mb double', 'avg_signal_strength double',
         'measurement_count bigint', 'active_towers bigint', 'event_date date']
    FROM hourly
    UNION ALL
    SELECT 'region_daily_summary', count(*), [],
        ['region string', 'total_data_volume_mb double', 'avg_signal_strength double', 'measurement_count bigint',
         'active_towers bigint', 'anomalous_measurements bigint', 'event_date date']
    FROM daily
),
numbered AS (SELECT *, generate_subscripts(definitions, 1) AS place FROM layers)
SELECT table_name, split_part(definitions[place], ' ', 1) AS column_name,
    nullif(place, len(definitions))::INT AS column_position, split_part(definitions[place], ' ', 2) AS data_type,
    place = len(definitions) AS is_partition, row_count, coalesce(filled[place], row_count) AS filled_rows
FROM numbered
