WITH calendar AS (
    SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM task_runs
),
runs AS (
    SELECT run_date, min(ended_at) FILTER (task_name = 'build_gold' AND outcome = 'success') AS published_at,
        epoch_us(published_at) - epoch_us(run_date + INTERVAL 34 HOUR) AS late_us,
        count(*) FILTER (outcome = 'failed') AS failed_tries,
        first(task_name ORDER BY started_at, task_run_id) FILTER (outcome = 'failed') AS first_failed_task
    FROM calendar LEFT JOIN task_runs USING (run_date)
    GROUP BY run_date
)
SELECT run_date, published_at,
    CASE WHEN late_us <= 0 THEN 'met' WHEN late_us > 0 THEN 'late' ELSE 'unpublished' END AS status,
    if(late_us < 0, 0, late_us // 1000000) AS seconds_late, failed_tries, first_failed_task
FROM runs
