WITH counted AS (
    SELECT *, retention_days + 15 AS target,
           (SELECT count(*) FROM $pieces piece
            WHERE piece.dbid = db_catalog.dbid AND media_kind = 'API'
              AND completion_time < TIMESTAMP '2024-01-31' - to_days(retention_days + 15)) AS overdue_pieces,
           coalesce(len([f FOR f IN filespaces IF regexp_matches(f.filespace_type, 'API:|JFS')]), 0)::INTEGER
               AS filespace_count
    FROM db_catalog
    WHERE retention_days IS NOT NULL
)
SELECT dbid, overdue_pieces, filespace_count, CASE
    WHEN NOT coalesce(uses_catalog, false) AND keep_time_days IS NULL THEN 28
    WHEN NOT coalesce(uses_catalog, false) AND keep_time_days < target THEN 21
    WHEN uses_catalog AND recovery_window_days < target THEN 22
    WHEN overdue_pieces > 0 THEN 26
    WHEN filespace_count = 0 THEN 23
    WHEN filespace_count > 1 THEN 27
    ELSE 0 END AS return_code
FROM counted
