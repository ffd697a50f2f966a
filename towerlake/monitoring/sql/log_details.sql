-- The events with their details, each null unless it has the right JSON type.
SELECT line_id, line_text, logged_at, run_date, check_name, status,
    texts[1] AS file_name, texts[2] AS reason, lists[1] AS missing_columns, lists[2] AS extra_columns,
    counts[1] AS reason_rows, counts[2] AS total_rows, counts[3] AS rejected_rows, counts[4] AS duplicate_rows,
    counts[5] AS towers_in_multiple_regions, counts[6] AS anomalous_rows,
    numbers[1] AS fraction, numbers[2] AS threshold
FROM (
    SELECT *,
        [CASE WHEN json_type(v) = 'VARCHAR' THEN v ->> '$' END
         FOR v IN json_extract(entry, ['file', 'reason'])] AS texts,
        [CASE WHEN v::VARCHAR = '[]' THEN ''
              WHEN list_distinct(json_type(v, '$[*]')) = ['VARCHAR'] THEN array_to_string(v ->> '$[*]', ',') END
         FOR v IN json_extract(entry, ['missing', 'extra'])] AS lists,
        [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v AS BIGINT) END
         FOR v IN json_extract(entry, ['rows', 'total_rows', 'rejected_rows', 'duplicate_rows',
                                       'towers_in_multiple_regions', 'anomalous_rows'])] AS counts,
        [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(v AS DOUBLE) END
         FOR v IN json_extract(entry, ['fraction', 'threshold'])] AS numbers
    FROM ({{log_events}})
)
