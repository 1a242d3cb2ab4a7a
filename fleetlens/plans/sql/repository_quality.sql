WITH facts AS (
    SELECT 'counters' AS table_name, *, count(*) AS deliveries FROM counters GROUP BY ALL
    UNION ALL BY NAME SELECT 'io_counters' AS table_name, *, count(*) AS deliveries FROM io_counters GROUP BY ALL
    UNION ALL BY NAME SELECT 'sql_stats' AS table_name, *, count(*) AS deliveries FROM sql_stats GROUP BY ALL
)
SELECT table_name, dbid, sum(deliveries)::BIGINT AS row_count, row_count - count(*) AS copy_count,
       count(*) FILTER (startup_time IS NULL) AS orphan_count
FROM facts LEFT JOIN $snapshots USING (dbid, instance_number, snap_id)
GROUP BY table_name, dbid
