WITH uncorrected AS (WITH measurements AS (FROM silver_rows) {{daily_summary}}),
corrected AS (WITH measurements AS ({{corrected_silver}}) {{daily_summary}}),
earlier AS (UNPIVOT uncorrected ON COLUMNS(* EXCLUDE (event_date, region)) INTO NAME figure VALUE published),
later AS (UNPIVOT corrected ON COLUMNS(* EXCLUDE (event_date, region)) INTO NAME figure VALUE "current")
SELECT event_date, region, figure, published, "current"
FROM earlier FULL JOIN later USING (event_date, region, figure)
WHERE coalesce(abs(published - "current") > 0.015, true)
