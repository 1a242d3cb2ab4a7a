WITH members AS (
    SELECT *
    FROM (SELECT dbid, instance_number, max(snap_id) AS snap_id FROM db_snapshots GROUP BY ALL)
    QUALIFY max(snap_id) OVER (PARTITION BY dbid) - snap_id <= 24
), latest AS (
    SELECT dbid, instance_number, snap_id, stat_name AS parameter, text_value AS value,
           count(*) OVER (PARTITION BY dbid, stat_name, text_value) AS alike
    FROM $timed_counters JOIN members USING (dbid, instance_number, snap_id)
    WHERE stat_group = 'parameter' AND text_value IS NOT NULL
)
SELECT * EXCLUDE (alike),
       first(value) OVER (PARTITION BY dbid, parameter ORDER BY alike DESC, instance_number) AS usual_value,
       count(*) OVER (PARTITION BY dbid, parameter) AS instances
FROM latest
QUALIFY value <> usual_value
