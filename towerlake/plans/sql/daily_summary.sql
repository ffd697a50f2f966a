-- The daily gold table over `measurements`.
SELECT event_date, region, {{gold_figures}}, count(*) FILTER (is_volume_anomaly) AS anomalous_measurements
FROM measurements
GROUP BY event_date, region
