-- The lines of the validation log that are events, with the JSON object as `entry`.
SELECT * FROM (
    SELECT *, try_cast(entry ->> 'ts' AS TIMESTAMPTZ) AS logged_at,
        try_strptime(regexp_extract(entry ->> 'run_date', '^[0-9]{8}$'), '%Y%m%d')::DATE AS run_date,
        entry ->> 'check' AS check_name, entry ->> 'status' AS status
    FROM (SELECT *, try_cast(line_text AS JSON) AS entry FROM validation_log)
    WHERE json_type(entry, ['ts', 'run_date', 'check', 'status']) = ['VARCHAR', 'VARCHAR', 'VARCHAR', 'VARCHAR']
      AND regexp_matches(entry ->> 'ts', 'T.*(Z|[+-][0-9:]+)$')
)
WHERE logged_at IS NOT NULL AND run_date IS NOT NULL
