WITH cells AS (
    SELECT event_date, region, event_hour, round(sum(data_volume_mb), 2) AS volume,
        count(DISTINCT tower_id) AS towers, avg(signal_strength) AS signal
    FROM silver_rows
    GROUP BY ALL
)
SELECT event_date, region, event_hour AS peak_hour, volume AS peak_volume_mb,
    volume / nullif(sum(volume) OVER whole_day, 0) AS peak_share, towers AS peak_towers, signal AS peak_signal_strength
FROM cells
WINDOW whole_day AS (PARTITION BY event_date, region)
QUALIFY row_number() OVER (whole_day ORDER BY volume DESC, event_hour) = 1
