WITH raw AS (FROM bronze_rows),
judged AS (
    SELECT *, unnest([
        {setting: 'strict', lowest: -110, highest: -40, percent_limit: 5, z_limit: 2.5},
        {setting: 'current', lowest: -120, highest: -30, percent_limit: 10, z_limit: 3},
        {setting: 'loose', lowest: -130, highest: -20, percent_limit: 15, z_limit: 4}
    ], recursive := true)
    FROM ({{checked_rows}})
),
kept AS (
    SELECT *, CASE WHEN reason IN ('', 'signal_strength_out_of_range') AND signal BETWEEN lowest AND highest
                   THEN volume END AS valid_volume
    FROM judged
),
scored AS (
    SELECT *, (valid_volume - avg(valid_volume) OVER peers) / nullif(stddev_samp(valid_volume) OVER peers, 0) AS z,
        min(valid_volume) OVER peers < max(valid_volume) OVER peers AS varies
    FROM kept
    WINDOW peers AS (PARTITION BY setting, _run_date, region)
)
SELECT setting, _run_date, count(*) AS total_rows, count(*) - count(valid_volume) AS rejected_rows,
    100 * rejected_rows <= percent_limit * total_rows AS gate_passed,
    count(*) FILTER (varies AND abs(z) > z_limit) AS anomalous_rows
FROM scored
GROUP BY setting, _run_date, percent_limit
