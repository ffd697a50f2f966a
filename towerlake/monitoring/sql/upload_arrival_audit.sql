WITH files AS (
    SELECT *, epoch_us(arrived_at) - epoch_us(run_date + INTERVAL 30 HOUR) AS waited_us,
        (SELECT count(*) FROM upload_lines l WHERE l.file_name = f.file_name AND trim(line_text, ' ') <> '')
            AS data_lines
    FROM ({{daily_files}}) f
),
calendar AS (SELECT unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS run_date FROM files)
SELECT run_date,
    CASE WHEN file_name IS NULL THEN 'missing' WHEN header_line IS NULL OR data_lines = 0 THEN 'empty'
         WHEN waited_us <= 0 THEN 'on_time' WHEN waited_us <= 14400000000 THEN 'delayed' ELSE 'overdue' END AS status,
    arrived_at, if(waited_us < 0, 0, waited_us // 1000000) AS wait_seconds, data_lines
FROM calendar LEFT JOIN files USING (run_date)
