-- The rate of each system statistic in the healthy snapshots of listed runs, over whole seconds.
SELECT stat_name, begin_time,
       (stat_value - lag(stat_value) OVER run) / nullif(date_diff('second', begin_time, end_time), 0) AS rate
FROM $timed_counters JOIN $runs USING (dbid, instance_number, startup_time)
WHERE stat_group = 'sysstat' AND error_count < 1
WINDOW run AS (PARTITION BY dbid, instance_number, startup_time, stat_name ORDER BY snap_id)
