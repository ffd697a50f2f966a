WITH measurements AS ({{own_day_rows}})
{{daily_summary}}
