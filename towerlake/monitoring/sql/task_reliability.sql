WITH runs AS (
    SELECT run_date, task_name, list(outcome ORDER BY try_number, task_run_id) AS outcomes
    FROM task_runs
    GROUP BY ALL
)
SELECT date_trunc('month', run_date)::DATE AS run_month, task_name, count(*) AS runs,
    count(*) FILTER (outcomes[1] = 'success') AS first_try_runs,
    count(*) FILTER (outcomes[1] <> 'success' AND list_contains(outcomes, 'success')) AS rescued_runs,
    count(*) FILTER (NOT list_contains(outcomes, 'success')) AS lost_runs,
    sum(len([outcome FOR outcome IN outcomes IF outcome = 'failed']))::BIGINT AS failed_tries
FROM runs
GROUP BY ALL
