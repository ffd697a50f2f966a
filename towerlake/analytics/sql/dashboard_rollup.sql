WITH periods AS (
    SELECT *, unnest(['day', 'week', 'month', 'all']) AS grain,
        unnest([event_date, date_trunc('week', event_date), date_trunc('month', event_date),
                (SELECT min(event_date) FROM silver_rows)])::DATE AS period_start
    FROM silver_rows
)
SELECT grain, period_start, coalesce(region, '') AS region, {{gold_figures}},
    count(*) FILTER (is_volume_anomaly) AS anomalous_measurements
FROM periods
GROUP BY grain, period_start, ROLLUP (periods.region)
