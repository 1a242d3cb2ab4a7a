SELECT report_key, count(*) AS file_count, min(mtime) AS first_mtime,
       first(file_path ORDER BY mtime DESC, file_path DESC) AS latest_path
FROM $report_keys
WHERE report_key IS NOT NULL
GROUP BY ALL
