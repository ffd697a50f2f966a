WITH moves AS (
    SELECT *, region IS DISTINCT FROM lag(region) OVER (PARTITION BY tower_id ORDER BY unix_timestamp, region) AS moved
    FROM silver_rows
),
numbered AS (
    SELECT *, count(*) FILTER (moved) OVER (PARTITION BY tower_id ORDER BY unix_timestamp, region) AS stay_number
    FROM moves
)
SELECT tower_id, stay_number, region, min(event_ts) AS valid_from,
    lead(min(event_ts)) OVER (PARTITION BY tower_id ORDER BY stay_number) AS valid_to, count(*) AS measurement_count
FROM numbered
GROUP BY tower_id, stay_number, region
