WITH logs AS (
    SELECT file_path, host_name, piece[2] AS db_name, piece[3] AS job_name,
           row_number() OVER (PARTITION BY host_name, piece[2], piece[3] ORDER BY mtime DESC, file_path)::INTEGER
               AS rank_no
    FROM (SELECT *, string_split(name, '.') AS piece FROM $named_files)
    WHERE len(piece) = 5 AND piece[1] = 'rman_backup' AND piece[5] = 'log' AND NOT list_contains(piece, '')
)
SELECT *, if(rank_no <= if(contains(job_name, 'backup_archivelog'), 200, 20), 'keep', 'delete') AS planned_action
FROM logs
