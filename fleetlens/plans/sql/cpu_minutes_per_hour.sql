WITH deltas AS (
    SELECT *, stat_value - lag(stat_value) OVER run AS delta
    FROM $timed_counters
    WHERE stat_group = 'time_model' AND stat_name IN ('DB CPU', 'background cpu time')
      AND error_count < 1 AND begin_time > TIMESTAMP '2024-01-31' - INTERVAL 7 DAY
    WINDOW run AS (PARTITION BY dbid, instance_number, startup_time, stat_name ORDER BY snap_id)
)
SELECT dbid, instance_number, snap_id, host_name, instance_name, end_time,
       round((2 * 6000 * sum(delta) // nullif(max(micros), 0)) / 2) / 100 AS cpu_minutes
FROM deltas JOIN $runs USING (dbid, instance_number, startup_time)
GROUP BY ALL
HAVING count(delta) = 2
