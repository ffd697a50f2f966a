WITH arrivals AS (
    SELECT event_date, (DATE '1970-01-01' + floor(epoch(_ingested_at) / 86400)::INT - event_date)::INT AS days_after,
        count(*) AS row_count, sum(data_volume_mb) AS volume_mb
    FROM silver_rows
    GROUP BY ALL
)
SELECT *,
    sum(row_count) OVER (PARTITION BY event_date ORDER BY days_after)
        / sum(row_count) OVER (PARTITION BY event_date) AS known_share
FROM arrivals
