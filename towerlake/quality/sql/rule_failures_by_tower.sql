WITH raw AS (FROM bronze_rows),
identified AS (
    SELECT *, count(*) OVER (PARTITION BY tower) AS tower_rows FROM ({{checked_rows}}) WHERE tower IS NOT NULL
)
SELECT tower AS tower_id, rule_name, count(*) AS failed_rows, tower_rows, count(*) / tower_rows AS failure_rate,
    count(DISTINCT _run_date) AS uploads_affected, max(_run_date) AS last_run_date
FROM (SELECT *, unnest(string_split(reason, ',')) AS rule_name FROM identified WHERE reason <> '')
GROUP BY tower, rule_name, tower_rows
