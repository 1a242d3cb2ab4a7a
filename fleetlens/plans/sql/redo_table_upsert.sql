SELECT * EXCLUDE (mtime, file_path, line_no)
FROM $redo_records
QUALIFY row_number() OVER (
    PARTITION BY host_name, instance_name, end_snap ORDER BY mtime DESC, file_path DESC, line_no DESC
) = 1
