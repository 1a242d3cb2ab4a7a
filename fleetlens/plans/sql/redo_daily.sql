WITH deltas AS (
    SELECT *, stat_value - lag(stat_value) OVER run AS delta
    FROM $timed_counters
    WHERE stat_group = 'sysstat' AND stat_name = 'redo size' AND begin_time > TIMESTAMP '2024-01-31' - INTERVAL 90 DAY
    WINDOW run AS (PARTITION BY dbid, instance_number, startup_time ORDER BY snap_id)
)
SELECT dbid, instance_number, begin_time::DATE AS redo_day, sum(delta)::BIGINT AS redo_bytes FROM deltas GROUP BY ALL
