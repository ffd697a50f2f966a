WITH measurements AS (FROM silver_rows)
{{daily_summary}}
