WITH towers AS (
    SELECT event_date, event_hour, region, tower_id,
        round(sum(-85 - signal_strength::DECIMAL(12, 9)) FILTER (signal_strength < -85), 2)::DOUBLE AS shortfall_db,
        count(*) FILTER (signal_strength < -85) AS weak_rows, count(*) AS tower_rows
    FROM silver_rows SEMI JOIN ({{degraded_signal_hours}}) USING (event_date, event_hour, region)
    GROUP BY ALL
)
SELECT event_date, event_hour, region, (row_number() OVER cell)::INT AS tower_rank,
    tower_id, shortfall_db, weak_rows, tower_rows
FROM towers
WHERE weak_rows > 0
WINDOW cell AS (PARTITION BY event_date, event_hour, region ORDER BY shortfall_db DESC, tower_id)
QUALIFY tower_rank <= 3
