WITH towers AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, region, tower_id, sum(data_volume_mb) AS volume,
        count(*) AS measurement_count
    FROM silver_rows
    GROUP BY ALL
)
SELECT week_start, region, (row_number() OVER (contest ORDER BY round(volume, 2) DESC, tower_id))::INT AS tower_rank,
    tower_id, round(volume, 2) AS volume_mb, measurement_count,
    volume / nullif(sum(volume) OVER contest, 0) AS region_share
FROM towers
WINDOW contest AS (PARTITION BY week_start, region)
QUALIFY tower_rank <= 10
