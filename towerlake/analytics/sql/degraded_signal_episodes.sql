WITH cells AS (
    SELECT event_date, event_hour, region, (event_date - DATE '1970-01-01') * 24 + event_hour AS clock_hour,
        clock_hour - row_number() OVER (PARTITION BY region ORDER BY event_date, event_hour) AS episode
    FROM ({{degraded_signal_hours}})
),
readings AS (
    SELECT *, avg(signal_strength) OVER (PARTITION BY region, clock_hour) AS cell_mean
    FROM silver_rows JOIN cells USING (event_date, event_hour, region)
)
SELECT region, to_timestamp(min(clock_hour) * 3600) AS started_at,
    to_timestamp((max(clock_hour) + 1) * 3600) AS ended_at, count(DISTINCT clock_hour)::INT AS degraded_hours,
    min(cell_mean) AS worst_signal_strength, count(*) AS measurement_count,
    count(DISTINCT tower_id) AS affected_towers, sum(data_volume_mb) AS volume_mb
FROM readings
GROUP BY region, episode
