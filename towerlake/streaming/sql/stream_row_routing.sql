SELECT _run_date, _dq_reason, if(_dq_reason = '', 'clean', 'quarantine') AS destination, count(*) AS row_count
FROM ({{row_checks}})
GROUP BY ALL
