WITH loaded AS (WITH raw AS (FROM bronze_rows WHERE _run_date <> '20240305'), {{gate_steps}} FROM silver),
repaired AS (WITH raw AS (FROM repaired_rows) FROM ({{checked_rows}}) WHERE reason = ''),
corrections AS (FROM ({{corrected_silver}}) WHERE correction_id IS NOT NULL),
origins AS (
    SELECT 1 AS origin, tower_id, region, unix_timestamp, event_date, signal_strength, data_volume_mb,
        is_volume_anomaly, _run_date
    FROM loaded
    UNION ALL
    SELECT 2, tower_id, region, unix_timestamp, event_date, signal_strength, data_volume_mb, is_volume_anomaly, ''
    FROM silver_rows
    UNION ALL
    SELECT 3, tower, trim(region, ' '), seconds, event_date, signal, volume, false, _run_date FROM repaired
    UNION ALL
    SELECT 4, tower_id, region, unix_timestamp, event_date, signal_strength, data_volume_mb, false, '' FROM corrections
),
chosen AS (
    FROM origins
    QUALIFY row_number() OVER (
        PARTITION BY tower_id, region, unix_timestamp ORDER BY origin, (_run_date, data_volume_mb, signal_strength) DESC
    ) = 1
),
measurements AS (
    SELECT tower_id, region, o.event_date, o.is_volume_anomaly, origin, correction_id,
        coalesce(c.signal_strength, o.signal_strength) AS signal_strength,
        coalesce(c.data_volume_mb, o.data_volume_mb) AS data_volume_mb
    FROM chosen o LEFT JOIN corrections c USING (tower_id, region, unix_timestamp)
)
SELECT event_date, region, {{gold_figures}}, count(*) FILTER (is_volume_anomaly) AS anomalous_measurements,
    count(*) FILTER (origin = 3) AS replayed_rows, count(correction_id) AS corrected_rows
FROM measurements
GROUP BY event_date, region
