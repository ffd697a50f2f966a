WITH raw AS (FROM bronze_rows), {{gate_steps}}
SELECT tower AS tower_id, trim(region, ' ') AS region, seconds AS unix_timestamp, count(*) AS copies,
    count(DISTINCT (signal, volume)) AS versions, count(DISTINCT _run_date) AS uploads,
    min(_run_date) AS first_run_date, max(_run_date) AS last_run_date,
    min(volume) AS min_volume_mb, max(volume) AS max_volume_mb
FROM valid
GROUP BY 1, 2, 3
HAVING count(*) > 1
