SELECT line_id, file_name,
    CASE WHEN line_text = header_line THEN 'repeated_header' WHEN found_fields < expected_fields THEN 'too_few_fields'
         ELSE 'too_many_fields' END AS problem,
    expected_fields, found_fields, line_text
FROM (
    SELECT *,
        len(string_split(regexp_replace(header_line, '"[^"]*("|$)', '', 'g'), ','))::INT AS expected_fields,
        len(string_split(regexp_replace(line_text, '"[^"]*("|$)', '', 'g'), ','))::INT AS found_fields
    FROM upload_files JOIN upload_lines USING (file_name)
    WHERE trim(line_text, ' ') <> ''
)
WHERE line_text = header_line OR found_fields <> expected_fields
