SELECT dbid, instance_number, snap_id, stat_group, stat_name, end_time, rise AS stat_delta, micros / 1e6 AS secs
FROM $rises
WHERE stat_group IN ('time_model', 'sysstat')
  AND end_time BETWEEN earlier_end_time AND earlier_end_time + INTERVAL 2 HOUR
