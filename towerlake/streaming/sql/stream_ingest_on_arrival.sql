WITH raw AS ({{landed_rows}}), {{gate_steps}}, measurements AS (FROM silver)
{{daily_summary}}
