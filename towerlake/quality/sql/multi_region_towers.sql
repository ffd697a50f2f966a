WITH raw AS (FROM bronze_rows), {{gate_steps}}
SELECT _run_date, tower AS tower_id, count(*) AS region_count, sum(n)::BIGINT AS row_count,
    first(region ORDER BY n DESC, region) AS main_region, max(n) AS main_region_rows
FROM (SELECT _run_date, tower, region, count(*) AS n FROM valid GROUP BY ALL)
GROUP BY _run_date, tower
HAVING count(*) > 1
