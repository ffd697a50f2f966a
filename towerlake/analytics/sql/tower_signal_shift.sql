WITH daily AS (SELECT tower_id, event_date, avg(signal_strength) AS signal FROM silver_rows GROUP BY ALL),
splits AS (
    SELECT tower_id, event_date AS shift_date,
        (count(*) OVER earlier)::INT AS days_before, (count(*) OVER later)::INT AS days_after,
        avg(signal) OVER earlier AS mean_before, avg(signal) OVER later AS mean_after,
        days_before * var_pop(signal) OVER earlier + days_after * var_pop(signal) OVER later AS squared_error
    FROM daily
    WINDOW earlier AS (PARTITION BY tower_id ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        later AS (PARTITION BY tower_id ORDER BY event_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
best AS (
    SELECT * FROM splits
    WHERE days_before >= 3 AND days_after >= 3
    QUALIFY squared_error <= min(squared_error) OVER (PARTITION BY tower_id) + 1e-9
)
SELECT * EXCLUDE (squared_error) FROM best
QUALIFY row_number() OVER (PARTITION BY tower_id ORDER BY shift_date) = 1
