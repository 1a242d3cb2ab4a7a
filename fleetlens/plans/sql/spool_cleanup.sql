SELECT file_path, line_no, line
FROM $file_lines
WHERE name LIKE '%.lst' AND line <> '' AND NOT contains(line, 'instance_name') AND NOT contains(line, '''')
