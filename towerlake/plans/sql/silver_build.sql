WITH raw AS (FROM bronze_rows), {{gate_steps}}
SELECT * EXCLUDE (_run_date) FROM silver
