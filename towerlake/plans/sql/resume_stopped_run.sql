SELECT event_date, event_hour, region, {{gold_figures}}
FROM ({{own_day_rows}})
GROUP BY event_date, event_hour, region
