SELECT event_date, event_hour, region, avg_signal_strength
FROM ({{gold_region_hourly_metrics}})
WHERE avg_signal_strength < -85
ORDER BY avg_signal_strength
