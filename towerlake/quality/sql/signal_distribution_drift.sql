WITH raw AS (FROM bronze_rows), {{gate_steps}},
uploaded AS (SELECT _run_date, trim(region, ' ') AS region, signal, count(*) AS n FROM valid GROUP BY 1, 2, 3),
history AS (
    SELECT _run_date, region, signal, m
    FROM (SELECT region, signal_strength AS signal, count(*) AS m FROM silver_rows GROUP BY ALL)
    JOIN (SELECT DISTINCT _run_date, region FROM uploaded) USING (region)
),
gaps AS (
    SELECT *, abs(sum(coalesce(n, 0)) OVER (pair ORDER BY signal) / sum(n) OVER pair
                - sum(coalesce(m, 0)) OVER (pair ORDER BY signal) / sum(m) OVER pair) AS gap
    FROM uploaded FULL JOIN history USING (_run_date, region, signal)
    WINDOW pair AS (PARTITION BY _run_date, region)
)
SELECT _run_date, region, sum(n)::BIGINT AS upload_rows, coalesce(sum(m), 0)::BIGINT AS baseline_rows, max(gap) AS drift
FROM gaps
GROUP BY ALL
