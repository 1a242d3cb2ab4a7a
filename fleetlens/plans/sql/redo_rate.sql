SELECT dbid, instance_number, snap_id, host_name, instance_name, end_time, round(micros / 1e6)::BIGINT AS secs,
       round((200 * 1000000 * rise::HUGEINT // nullif(micros, 0)) / 2) / 100 AS redo_bytes_sec
FROM $rises JOIN $runs USING (dbid, instance_number, startup_time)
WHERE stat_group = 'sysstat' AND stat_name = 'redo size' AND instance_name <> 'awr'
