WITH host AS (
    SELECT dbid, instance_number, snap_id,
           max(rise) FILTER (stat_group = 'osstat' AND stat_name = 'BUSY_TIME')::DOUBLE AS busy,
           max(rise) FILTER (stat_group = 'osstat' AND stat_name = 'IDLE_TIME')::DOUBLE AS idle,
           max(rise) FILTER (stat_group = 'time_model' AND stat_name = 'DB CPU') AS db_cpu
    FROM $rises
    GROUP BY ALL
), cpus AS (
    SELECT DISTINCT * FROM counters WHERE stat_group = 'osstat' AND stat_name = 'NUM_CPUS'
)
SELECT dbid, instance_number, snap_id, 100 * busy / nullif(busy + idle, 0) AS busy_pct,
       busy_pct / 100 * stat_value AS busy_cpus, db_cpu / nullif(10000 * busy, 0) AS db_share
FROM host LEFT JOIN cpus USING (dbid, instance_number, snap_id)
WHERE busy >= 0 AND idle >= 0
