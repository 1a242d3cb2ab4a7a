WITH deltas AS (
    SELECT dbid, instance_number, snap_id, stat_value - lag(stat_value) OVER run AS read_bytes
    FROM $timed_counters
    WHERE stat_group = 'sysstat' AND stat_name = 'logical read bytes from cache'
      AND begin_time > TIMESTAMP '2024-01-31' - INTERVAL 90 DAY
    WINDOW run AS (PARTITION BY dbid, instance_number, startup_time ORDER BY snap_id)
)
SELECT * FROM deltas
WHERE read_bytes IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY dbid, instance_number ORDER BY read_bytes DESC, snap_id) = 1
