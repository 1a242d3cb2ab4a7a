SELECT dbid, instance_number, snap_id, host_name, instance_name, end_time,
       round((200 * (stat_value - lag(stat_value) OVER run)::HUGEINT // nullif(micros, 0)) / 2) / 100 AS cpu_per_sec
FROM $timed_counters JOIN $runs USING (dbid, instance_number, startup_time)
WHERE stat_group = 'time_model' AND stat_name = 'DB CPU'
WINDOW run AS (PARTITION BY dbid, instance_number, startup_time ORDER BY snap_id)
