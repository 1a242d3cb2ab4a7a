SELECT dbid, db_name,
       standby_progress.applied_scn, strftime(standby_progress.applied_time, '%Y-%m-%d_%H:%M:%S') AS applied_time,
       standby_progress.read_scn, strftime(standby_progress.read_time, '%Y-%m-%d_%H:%M:%S') AS read_time,
       standby_progress.newest_scn, strftime(standby_progress.newest_time, '%Y-%m-%d_%H:%M:%S') AS newest_time
FROM db_catalog
WHERE standby_progress IS NOT NULL
