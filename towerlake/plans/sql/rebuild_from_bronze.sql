WITH raw AS (FROM bronze_rows), {{gate_steps}}, measurements AS (FROM silver)
{{daily_summary}}
