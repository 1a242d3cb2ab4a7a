SELECT DISTINCT host_name, instance_name, stat_name, date_trunc('second', end_time) AS end_time, stat_value
FROM $timed_counters JOIN $runs USING (dbid, instance_number, startup_time)
WHERE stat_group = 'osstat' AND stat_name IN ('BUSY_TIME', 'IDLE_TIME')
