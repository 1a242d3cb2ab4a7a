SELECT dbid, instance_number, snap_id, stat_group, stat_name, lag(snap_id) OVER run AS prev_snap_id,
       stat_value - lag(stat_value) OVER run AS stat_delta, micros / 1e6 AS secs
FROM $timed_counters
WHERE stat_group IN ('time_model', 'sysstat', 'osstat', 'event')
WINDOW run AS (PARTITION BY dbid, instance_number, startup_time, stat_group, stat_name ORDER BY snap_id)
