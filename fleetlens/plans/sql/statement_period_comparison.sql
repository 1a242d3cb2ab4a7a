WITH timed AS (
    SELECT *
    FROM $timed_statements JOIN $half_days ON begin_time >= start AND begin_time < stop
    WHERE elapsed_time_delta IS NOT NULL AND micros > 0
), covered AS (
    SELECT side, dbid, sum(longest) / 3600000000 AS hour_count
    FROM (SELECT side, dbid, snap_id, max(micros) AS longest FROM timed GROUP BY ALL)
    GROUP BY side, dbid
    QUALIFY count(*) OVER (PARTITION BY dbid) = 2
), plans AS (
    SELECT side, dbid, sql_id, plan_hash_value, sum(elapsed_time_delta) AS elapsed, sum(coalesce(executions, 0)) AS runs
    FROM timed
    GROUP BY ALL
), statements AS (
    SELECT side, dbid, sql_id, first(plan_hash_value ORDER BY elapsed DESC, plan_hash_value) AS main_plan,
           sum(runs) / hour_count AS often, sum(elapsed) / 1000000 / nullif(sum(runs), 0) AS secs,
           sum(elapsed) / 1000000 / hour_count AS busy
    FROM plans JOIN covered USING (side, dbid)
    GROUP BY side, dbid, sql_id, hour_count
), compared AS (
    SELECT dbid, sql_id, a.main_plan AS plan_before, z.main_plan AS plan_after,
           coalesce(a.often, 0) AS execs_per_hour_before, coalesce(z.often, 0) AS execs_per_hour_after,
           a.secs AS secs_per_exec_before, z.secs AS secs_per_exec_after,
           coalesce(a.busy, 0) AS load_before, coalesce(z.busy, 0) AS load_after,
           load_after - load_before AS added_load,
           if(z.secs IS NULL, NULL, (z.often - a.often) * a.secs) AS from_volume,
           (z.secs - a.secs) * z.often AS from_speed
    FROM (FROM statements WHERE side = 'before') a
    FULL JOIN (FROM statements WHERE side = 'after') z USING (dbid, sql_id)
)
SELECT dbid, (row_number() OVER (PARTITION BY dbid ORDER BY added_load DESC, sql_id))::INTEGER AS rank_no,
       * EXCLUDE (dbid)
FROM compared
WHERE added_load > 0
QUALIFY rank_no <= 10
