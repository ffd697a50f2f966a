WITH raw AS (FROM bronze_rows), {{gate_steps}}
SELECT _run_date, region, count(*) AS row_count, max(mu) AS mu, max(sigma) AS sigma,
    count(*) FILTER (flag) AS anomalous_rows
FROM valid
GROUP BY _run_date, region
