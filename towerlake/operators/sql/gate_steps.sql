-- From `raw` through the gate to `silver`. Queries use the steps they need.
checked AS ({{checked_rows}}),
valid AS (
    SELECT *,
        avg(volume) OVER peers AS mu,
        CASE WHEN min(volume) OVER peers < max(volume) OVER peers THEN stddev_samp(volume) OVER peers
             WHEN count(*) OVER peers > 1 THEN 0 END AS sigma,
        (volume - mu) / nullif(sigma, 0) AS z_score,
        coalesce(abs(z_score) > 3, false) AS flag
    FROM checked
    WHERE reason = ''
    WINDOW peers AS (PARTITION BY _run_date, region)
),
accepted AS (
    SELECT _run_date
    FROM checked
    GROUP BY _run_date
    HAVING bool_and(regexp_full_match(_source_file, 'network_metrics_[0-9]{8}\.csv'))
       AND 10 * count(*) FILTER (reason <> '') <= count(*)
),
admitted AS (
    SELECT tower AS tower_id, trim(region, ' ') AS region, seconds AS unix_timestamp, signal AS signal_strength,
        volume AS data_volume_mb, flag AS is_volume_anomaly, to_timestamp(seconds) AS event_ts, event_date,
        event_hour, _source_file, _ingested_at, _run_date
    FROM valid SEMI JOIN accepted USING (_run_date)
),
silver AS (
    SELECT * FROM admitted
    QUALIFY row_number() OVER (
        PARTITION BY tower_id, region, unix_timestamp
        ORDER BY (_run_date, data_volume_mb, signal_strength, is_volume_anomaly, _source_file, _ingested_at) DESC
    ) = 1
)
