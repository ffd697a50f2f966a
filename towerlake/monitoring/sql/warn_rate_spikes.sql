WITH runs AS (
    SELECT run_date, count(DISTINCT line_text) AS check_events,
        count(DISTINCT line_text) FILTER (status = 'WARN') AS warn_events
    FROM ({{log_events}})
    WHERE status IN ('PASS', 'WARN', 'FAIL')
    GROUP BY run_date
)
SELECT *, warn_events / check_events AS warn_rate,
    sum(warn_events) OVER earlier / sum(check_events) OVER earlier AS baseline_rate,
    coalesce(warn_events * sum(check_events) OVER earlier > 2 * check_events * sum(warn_events) OVER earlier, false)
        AS is_spike
FROM runs
WINDOW earlier AS (ORDER BY run_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
