SELECT event_date, region, n AS measurement_count, signals[(5 * n + 99) // 100] AS p05,
    signals[(50 * n + 99) // 100] AS p50, signals[(95 * n + 99) // 100] AS p95, weak / n AS weak_share
FROM (
    SELECT event_date, region, count(*) AS n, list(signal_strength ORDER BY signal_strength) AS signals,
        count(*) FILTER (signal_strength < -85) AS weak
    FROM silver_rows
    GROUP BY ALL
)
