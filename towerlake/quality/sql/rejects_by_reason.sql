WITH raw AS (FROM bronze_rows), checked AS ({{checked_rows}}),
uploads AS (SELECT _run_date, count(*) AS total, count(*) FILTER (reason <> '') AS rejected FROM checked GROUP BY ALL)
SELECT _run_date, reason AS _dq_reason, count(*) AS row_count,
    count(*) / total AS upload_share, count(*) / rejected AS reject_share
FROM checked JOIN uploads USING (_run_date)
WHERE reason <> ''
GROUP BY _run_date, reason, total, rejected
