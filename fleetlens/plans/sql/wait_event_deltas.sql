SELECT dbid, instance_number, snap_id, startup_time, begin_time, end_time,
       stat_value - lag(stat_value) OVER run AS waits,
       time_waited_micro - lag(time_waited_micro) OVER run AS waited_micro, micros / 1e6 AS secs
FROM $timed_counters
WHERE stat_group = 'event' AND stat_name = 'direct path read' AND begin_time > TIMESTAMP '2024-01-31' - INTERVAL 3 DAY
WINDOW run AS (PARTITION BY dbid, instance_number, startup_time ORDER BY snap_id)
