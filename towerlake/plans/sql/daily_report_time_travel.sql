WITH loads AS (SELECT DISTINCT event_date, region, _ingested_at AS valid_from FROM silver_rows)
SELECT event_date, region, (row_number() OVER versions)::INT AS version_number, valid_from,
    lead(valid_from) OVER versions AS valid_to,
    {{gold_figures}}, count(*) FILTER (is_volume_anomaly) AS anomalous_measurements
FROM loads JOIN silver_rows USING (event_date, region)
WHERE _ingested_at <= valid_from
GROUP BY event_date, region, valid_from
WINDOW versions AS (PARTITION BY event_date, region ORDER BY valid_from)
