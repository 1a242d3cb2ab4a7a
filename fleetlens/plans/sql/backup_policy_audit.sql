WITH checks AS (
    SELECT dbid, 'retention' AS check_name, if(uses_catalog, recovery_window_days, keep_time_days) AS observed,
           observed >= retention_days + 15 AS passes
    FROM db_catalog
    UNION ALL
    SELECT dbid, 'filespaces',
           coalesce(len([f FOR f IN filespaces IF regexp_matches(f.filespace_type, 'API:|JFS')]), 0) AS found, found = 1
    FROM db_catalog
    UNION ALL
    SELECT dbid, 'change_tracking', NULL, MAP {'ENABLED': true, 'DISABLED': false}[change_tracking] FROM db_catalog
    UNION ALL
    SELECT dbid, 'archive_usage', archive_pct_used, archive_pct_used < 70 FROM db_catalog
)
SELECT dbid, check_name, observed::INTEGER AS observed,
       if(passes IS NULL, 'unknown', if(passes, 'pass', 'fail')) AS outcome
FROM checks
