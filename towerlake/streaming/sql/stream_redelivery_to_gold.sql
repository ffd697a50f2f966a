WITH arrived AS (WITH raw AS ({{landed_rows}}), {{gate_steps}} FROM raw SEMI JOIN accepted USING (_run_date)),
published AS (
    WITH raw AS (FROM bronze_rows ANTI JOIN arrived USING (_run_date) UNION ALL BY NAME FROM arrived),
    {{gate_steps}},
    measurements AS (FROM silver)
    {{daily_summary}}
)
SELECT published.*, coalesce(earlier.measurement_count, 0) AS previous_count
FROM published LEFT JOIN ({{rebuild_from_bronze}}) earlier USING (event_date, region)
