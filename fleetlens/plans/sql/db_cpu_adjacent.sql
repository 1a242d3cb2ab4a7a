SELECT dbid, instance_number, snap_id, host_name, instance_name, end_time,
       round((200 * coalesce(rise, -1)::HUGEINT // nullif(micros, 0)) / 2) / 100 AS cpu_per_sec
FROM $rises JOIN $runs USING (dbid, instance_number, startup_time)
WHERE stat_group = 'time_model' AND stat_name = 'DB CPU' AND error_count < 1 AND earlier_error_count < 1
