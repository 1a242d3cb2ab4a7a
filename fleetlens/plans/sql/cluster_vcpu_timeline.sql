WITH deltas AS (
    SELECT *, stat_value - lag(stat_value) OVER run AS delta
    FROM $timed_counters
    WHERE stat_group = 'time_model' AND stat_name IN ('DB CPU', 'background cpu time')
      AND begin_time > TIMESTAMP '2024-01-31' - INTERVAL 90 DAY
    WINDOW run AS (PARTITION BY dbid, instance_number, startup_time, stat_name ORDER BY snap_id)
), usage AS (
    SELECT dbid, instance_number, snap_id, db_name, instance_name, end_time,
           round((200 * sum(delta) // max(micros)) / 2) AS hundredths
    FROM deltas JOIN $runs USING (dbid, instance_number, startup_time)
    WHERE micros <> 0
    GROUP BY ALL
    HAVING count(delta) = 2
)
SELECT dbid, one.end_time, (one.hundredths + two.hundredths) / 100 AS vcpu
FROM usage one JOIN usage two USING (dbid, snap_id)
WHERE one.instance_name = one.db_name || '1' AND two.instance_name = two.db_name || '2'
UNION
SELECT dbid, end_time, hundredths / 100 FROM usage WHERE instance_name = db_name
