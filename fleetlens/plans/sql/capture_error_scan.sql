SELECT file_path, host_files.host_name, count(line) AS error_lines, count(line) > 0 AS failed,
       min(line_no) AS first_error_line_no, arg_min(line, line_no) AS first_error
FROM host_files LEFT JOIN (SELECT * FROM $file_lines WHERE contains(line, 'ORA-')) USING (file_path)
WHERE file_path LIKE '%.cap'
GROUP BY ALL
