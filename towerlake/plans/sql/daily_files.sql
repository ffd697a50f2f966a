-- The listed files that are named for a real date.
SELECT *, strftime(run_date, '%Y%m%d') AS _run_date
FROM (
    SELECT *,
        try_strptime(regexp_extract(file_name, '^network_metrics_([0-9]{8})\.csv$', 1), '%Y%m%d')::DATE AS run_date
    FROM upload_files
)
WHERE run_date IS NOT NULL
