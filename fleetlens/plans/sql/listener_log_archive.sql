SELECT host_files.host_name, log_month, count(DISTINCT file_path) AS file_count,
       count(line) AS line_count, coalesce(sum(length(line)), 0)::BIGINT AS char_count,
       any_value(line ORDER BY log_day, file_path, line_no) AS first_line,
       any_value(line ORDER BY log_day DESC, file_path DESC, line_no DESC) AS last_line
FROM $daily_logs JOIN host_files USING (file_path) LEFT JOIN $file_lines USING (file_path)
GROUP BY ALL
