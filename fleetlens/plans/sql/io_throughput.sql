WITH deltas AS (
    SELECT *, 1000000 * (stat_value - lag(stat_value) OVER run)::HUGEINT AS scaled
    FROM $timed_counters JOIN $runs USING (dbid, instance_number, startup_time)
    WHERE stat_group = 'sysstat' AND begin_time > TIMESTAMP '2024-01-31' - INTERVAL 30 DAY
    WINDOW run AS (PARTITION BY dbid, instance_number, startup_time, stat_name ORDER BY snap_id)
)
SELECT dbid, instance_number, snap_id, r.host_name, r.instance_name, r.end_time,
       round((2 * r.scaled // nullif(r.micros, 0)) / 2)::BIGINT AS read_bytes_sec,
       round((2 * w.scaled // nullif(r.micros, 0)) / 2)::BIGINT AS write_bytes_sec,
       round((200 * (r.scaled + w.scaled) // nullif(r.micros, 0)) / 2) / 100 AS io_bytes_sec
FROM deltas r JOIN deltas w USING (dbid, instance_number, snap_id)
WHERE r.stat_name = 'physical read total bytes' AND w.stat_name = 'physical write total bytes'
