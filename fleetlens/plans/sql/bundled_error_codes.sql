WITH found AS (
    SELECT file_path, line_no::BIGINT AS line_no,
           unnest(list_distinct(regexp_extract_all(line, '(?:ORA|TNS|RMAN|SP2)-[0-9]+'))) AS error_code
    FROM $file_lines
)
SELECT host_name, file_kind, bundle_month, error_code, count(*) AS line_count, count(DISTINCT file_path) AS file_count,
       arg_min(file_path, lines_before + line_no) AS first_file_path,
       arg_min(line_no, lines_before + line_no) AS first_line_no, min(lines_before + line_no) AS first_bundle_line_no
FROM found JOIN $monthly_log_bundles USING (file_path)
GROUP BY ALL
