WITH raw AS (FROM repaired_rows),
fates AS (
    SELECT c._run_date, c.volume,
        CASE WHEN c.reason <> '' THEN 'still_rejected'
             WHEN s.tower_id IS NOT NULL THEN 'already_present'
             WHEN row_number() OVER (
                 PARTITION BY c.reason, c.tower, trim(c.region, ' '), c.seconds
                 ORDER BY (c._run_date, c.volume, c.signal) DESC
             ) = 1 THEN 'inserted'
             ELSE 'superseded' END AS fate
    FROM ({{checked_rows}}) c
    LEFT JOIN silver_rows s ON s.tower_id = c.tower AND s.region = trim(c.region, ' ') AND s.unix_timestamp = c.seconds
)
SELECT _run_date, count(*) AS replayed_rows,
    count(*) FILTER (fate = 'still_rejected') AS still_rejected,
    count(*) FILTER (fate = 'already_present') AS already_present,
    count(*) FILTER (fate = 'inserted') AS inserted,
    count(*) FILTER (fate = 'superseded') AS superseded,
    coalesce(sum(volume) FILTER (fate = 'inserted'), 0) AS inserted_volume_mb
FROM fates
GROUP BY ALL
