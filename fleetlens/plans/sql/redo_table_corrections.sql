WITH revisions AS (
    SELECT *, row_number() OVER one_key AS revision, lag(record) OVER one_key AS earlier
    FROM $redo_records record
    WINDOW one_key AS (PARTITION BY host_name, instance_name, end_snap ORDER BY mtime, file_path, line_no)
)
SELECT host_name, instance_name, end_snap, revision,
       concat_ws(',', if(dbid <> earlier.dbid, 'dbid', NULL), if(snap_date <> earlier.snap_date, 'snap_date', NULL),
                 if(snap_interval_s <> earlier.snap_interval_s, 'snap_interval_s', NULL),
                 if(redo_mo_s IS DISTINCT FROM earlier.redo_mo_s, 'redo_mo_s', NULL)) AS changed_fields,
       earlier.dbid AS prev_dbid, dbid, earlier.snap_date AS prev_snap_date, snap_date,
       earlier.snap_interval_s AS prev_snap_interval_s, snap_interval_s, earlier.redo_mo_s AS prev_redo_mo_s, redo_mo_s,
       earlier.mtime AS prev_mtime, mtime, earlier.file_path AS prev_file_path, file_path,
       earlier.line_no AS prev_line_no, line_no
FROM revisions
WHERE revision > 1 AND changed_fields <> ''
