SELECT file_path, report_key,
       first(total ORDER BY row_no) FILTER (stat_name = 'cell physical IO bytes eligible for predicate offload')
           AS eligible_bytes,
       first(total ORDER BY row_no) FILTER (stat_name = 'cell physical IO bytes saved by storage index') AS saved_bytes,
       first(total ORDER BY row_no) FILTER (stat_name = 'cell partial writes in flash cache') AS partial_writes
FROM $report_keys LEFT JOIN $report_activity_stats USING (file_path)
WHERE file_text <> ''
GROUP BY ALL
