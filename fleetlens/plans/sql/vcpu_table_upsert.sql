WITH healthy AS (
    SELECT * FROM $snapshots WHERE error_count < 1
), time_model AS (
    SELECT dbid, instance_number, snap_id,
           sum(rise) FILTER (stat_name = 'DB CPU') + sum(rise) FILTER (stat_name = 'background cpu time') AS cpu,
           sum(rise) FILTER (stat_name = 'DB time') AS db_time
    FROM $rises
    WHERE stat_group = 'time_model'
    GROUP BY ALL
)
SELECT host_name, instance_name, snap_id - 1 AS begin_snap, snap_id AS end_snap,
       floor(micros / 1000)::BIGINT AS snap_interval_ms, strftime(end_time, '%Y-%m-%d %H:%M') AS snap_date,
       round((2 * 110 * cpu // nullif(micros, 0)) / 2) / 100 AS vcpu,
       round((200 * db_time // 60000000) / 2) / 100 AS dbtime_min
FROM healthy
JOIN (SELECT dbid, instance_number, startup_time, snap_id + 1 AS snap_id FROM healthy)
    USING (dbid, instance_number, startup_time, snap_id)
JOIN $runs USING (dbid, instance_number, startup_time)
LEFT JOIN time_model USING (dbid, instance_number, snap_id)
WHERE length(host_name) BETWEEN 1 AND 25 AND length(instance_name) BETWEEN 1 AND 25
QUALIFY count(*) OVER (PARTITION BY host_name, instance_name, snap_id) = 1
