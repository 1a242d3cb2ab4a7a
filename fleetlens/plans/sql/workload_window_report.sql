WITH ranges AS (
    SELECT DISTINCT dbid, instance_number, min(snap_id) OVER (PARTITION BY dbid) AS begin_snap,
           max(snap_id) OVER (PARTITION BY dbid) AS end_snap
    FROM $snapshots
    WHERE date_trunc('hour', begin_time) >= TIMESTAMP '2024-01-30 07:00:00'
      AND date_trunc('hour', end_time) <= TIMESTAMP '2024-01-30 18:00:00'
), judged AS (
    SELECT ranges.*,
           CASE WHEN begin_snap = end_snap OR a.snap_id IS NULL OR z.snap_id IS NULL THEN 'incomplete'
                WHEN a.startup_time <> z.startup_time THEN 'restarted' ELSE 'ok' END AS outcome,
           if(outcome = 'ok', (epoch_us(z.end_time) - epoch_us(a.end_time)) / 60000000, NULL) AS elapsed_min
    FROM ranges
    LEFT JOIN (SELECT *, snap_id AS begin_snap FROM $snapshots) AS a USING (dbid, instance_number, begin_snap)
    LEFT JOIN (SELECT *, snap_id AS end_snap FROM $snapshots) AS z USING (dbid, instance_number, end_snap)
), rises AS (
    SELECT dbid, instance_number, stat_group, stat_name, z.stat_value - a.stat_value AS rise,
           z.time_waited_micro - a.time_waited_micro AS waited
    FROM judged
    JOIN (SELECT DISTINCT *, snap_id AS begin_snap FROM counters) AS a USING (dbid, instance_number, begin_snap)
    JOIN (SELECT DISTINCT *, snap_id AS end_snap FROM counters) AS z
        USING (dbid, instance_number, end_snap, stat_group, stat_name)
    WHERE outcome = 'ok'
), figures AS (
    SELECT dbid, instance_number,
           max(rise) FILTER (stat_group = 'time_model' AND stat_name = 'DB time') / 60000000 AS db_time_min,
           max(rise) FILTER (stat_group = 'time_model' AND stat_name = 'DB CPU') / 60000000 AS db_cpu_min,
           max(rise) FILTER (stat_group = 'sysstat' AND stat_name = 'physical read total bytes') AS read_bytes,
           max(rise) FILTER (stat_group = 'sysstat' AND stat_name = 'physical write total bytes') AS write_bytes,
           first(stat_name ORDER BY waited DESC, stat_name)
               FILTER (stat_group = 'event' AND waited IS NOT NULL) AS top_event
    FROM rises
    GROUP BY dbid, instance_number
), statements AS (
    SELECT dbid, instance_number, sql_id AS top_sql_id
    FROM judged JOIN (SELECT DISTINCT * FROM sql_stats) USING (dbid, instance_number)
    WHERE outcome = 'ok' AND snap_id > begin_snap AND snap_id <= end_snap AND elapsed_time_delta IS NOT NULL
    GROUP BY dbid, instance_number, sql_id
    QUALIFY row_number() OVER (PARTITION BY dbid, instance_number ORDER BY sum(elapsed_time_delta) DESC, sql_id) = 1
)
SELECT *
FROM judged LEFT JOIN figures USING (dbid, instance_number) LEFT JOIN statements USING (dbid, instance_number)
