-- The standard housekeeping policy.
SELECT * FROM (VALUES
    (1, 'logs', '*Purge_DIAG*', 65), (2, 'logs', '*Show_PB*', 35), (3, 'logs', 'locked_sessions*', 35),
    (4, 'trace', '*.trc', 15), (5, 'trace', '*.trm', 15), (6, 'audit', '*.aud', 15), (7, 'trace', '*.aud', 30),
    (8, 'cdump', '*', 30), (9, 'housekeeping', '*.log', 7), (10, 'listener', '*.log', 60),
    (11, 'tsm', 'tsm_archive.*.log.gz', 31), (12, 'tsm', 'tsm_archive.*.log', 15)
) rules(rule_id, folder, pattern, days)
