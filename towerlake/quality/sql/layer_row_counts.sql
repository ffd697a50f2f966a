WITH raw AS (FROM bronze_rows), {{gate_steps}},
uploads AS (
    SELECT _run_date, count(*) AS landed_rows, count(*) FILTER (reason <> '') AS invalid_rows,
        _run_date IN (FROM accepted) AS is_accepted
    FROM checked
    GROUP BY _run_date
),
credited AS (SELECT _run_date, count(*) AS kept FROM silver GROUP BY ALL),
published AS (
    SELECT strftime(event_date, '%Y%m%d') AS _run_date, count(DISTINCT (event_hour, region)) AS cells,
        count(DISTINCT region) AS regions
    FROM silver
    GROUP BY event_date
)
SELECT _run_date, landed_rows, invalid_rows, if(is_accepted, 0, landed_rows - invalid_rows) AS held_rows,
    if(is_accepted, landed_rows - invalid_rows - coalesce(kept, 0), 0) AS duplicate_rows,
    coalesce(kept, 0) AS kept_rows, coalesce(cells, 0) AS hourly_rows, coalesce(regions, 0) AS daily_rows
FROM uploads LEFT JOIN credited USING (_run_date) LEFT JOIN published USING (_run_date)
