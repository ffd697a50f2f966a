WITH raw AS (FROM bronze_rows),
reasons AS (SELECT _run_date, reason, count(*) AS n FROM ({{checked_rows}}) GROUP BY ALL)
SELECT _run_date, sum(n)::BIGINT AS total_rows, sum(if(reason = '', 0, n))::BIGINT AS rejected_rows,
    rejected_rows / total_rows AS rejected_fraction,
    CASE WHEN 10 * rejected_rows > total_rows THEN 'FAIL' WHEN rejected_rows = 0 THEN 'PASS' ELSE 'WARN' END AS status,
    first(reason ORDER BY n DESC, reason) FILTER (reason <> '') AS top_reason
FROM reasons
GROUP BY _run_date
