WITH measurements AS ({{corrected_silver}})
SELECT *, event_date IN (SELECT event_date FROM measurements WHERE correction_id IS NOT NULL) AS refreshed
FROM ({{daily_summary}})
