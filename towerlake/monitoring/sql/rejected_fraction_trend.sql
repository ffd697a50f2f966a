WITH runs AS (
    SELECT run_date, total_rows, rejected_rows
    FROM ({{log_details}})
    WHERE check_name = 'row_checks' AND total_rows > 0 AND rejected_rows IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY logged_at DESC, line_id DESC) = 1
)
SELECT *, rejected_rows / total_rows AS rejected_fraction,
    sum(rejected_rows) OVER one_week / sum(total_rows) OVER one_week AS fraction_7d,
    sum(rejected_rows) OVER four_weeks / sum(total_rows) OVER four_weeks AS fraction_28d,
    fraction_7d > fraction_28d AS rising
FROM runs
WINDOW one_week AS (ORDER BY run_date RANGE INTERVAL 6 DAY PRECEDING),
    four_weeks AS (ORDER BY run_date RANGE INTERVAL 27 DAY PRECEDING)
