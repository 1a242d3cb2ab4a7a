-- Each counter with its rise since the snapshot directly before it in the same run.
SELECT later.*, later.stat_value - earlier.stat_value AS rise,
       later.time_waited_micro - earlier.time_waited_micro AS waited_rise,
       earlier.error_count AS earlier_error_count, earlier.end_time AS earlier_end_time
FROM $timed_counters later
JOIN (SELECT * REPLACE (snap_id + 1 AS snap_id) FROM $timed_counters) earlier
    USING (dbid, instance_number, startup_time, stat_group, stat_name, snap_id)
