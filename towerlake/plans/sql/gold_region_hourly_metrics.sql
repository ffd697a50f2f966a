SELECT event_date, event_hour, region, {{gold_figures}}
FROM silver_rows
GROUP BY event_date, event_hour, region
