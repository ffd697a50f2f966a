WITH weeks AS (
    SELECT event_date, region, round(sum(total_data_volume_mb) OVER (
        PARTITION BY region ORDER BY event_date RANGE INTERVAL 7 DAYS PRECEDING
    ), 2) AS volume_7d
    FROM ({{gold_region_daily_summary}})
),
hours AS (
    SELECT event_date, region, count(*)::INT AS reported_hours,
        (count(*) FILTER (avg_signal_strength < -85))::INT AS degraded_hours,
        first(event_hour ORDER BY avg_signal_strength, event_hour) FILTER (avg_signal_strength < -85) AS weakest_hour,
        min(avg_signal_strength) FILTER (avg_signal_strength < -85) AS weakest_signal_strength
    FROM ({{gold_region_hourly_metrics}})
    GROUP BY event_date, region
)
SELECT event_date, region, volume_7d, (rank() OVER (PARTITION BY event_date ORDER BY volume_7d DESC))::INT AS volume_rank,
    reported_hours, degraded_hours, weakest_hour, weakest_signal_strength
FROM weeks JOIN hours USING (event_date, region)
