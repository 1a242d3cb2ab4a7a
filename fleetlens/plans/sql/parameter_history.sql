WITH changes AS (
    SELECT *, lag(text_value) OVER series AS previous_value,
           startup_time <> lag(startup_time) OVER series AS after_restart
    FROM $timed_counters
    WHERE stat_group = 'parameter' AND text_value IS NOT NULL
    WINDOW series AS (PARTITION BY dbid, instance_number, stat_name ORDER BY snap_id)
    QUALIFY text_value IS DISTINCT FROM previous_value
)
SELECT dbid, instance_number, stat_name AS parameter, text_value AS value, snap_id AS first_snap,
       end_time AS valid_from,
       lead(end_time) OVER (PARTITION BY dbid, instance_number, stat_name ORDER BY snap_id) AS valid_to,
       previous_value, after_restart
FROM changes
