-- The unrounded vCPU use between consecutive snapshots.
SELECT dbid, instance_number, snap_id, startup_time, begin_time, end_time, micros,
       sum(rise)::DOUBLE / micros AS vcpu
FROM $rises
WHERE stat_group = 'time_model' AND stat_name IN ('DB CPU', 'background cpu time') AND micros > 0
GROUP BY dbid, instance_number, snap_id, startup_time, begin_time, end_time, micros
HAVING count(rise) = 2
