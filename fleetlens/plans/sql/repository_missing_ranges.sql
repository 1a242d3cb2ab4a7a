WITH expected AS (
    SELECT DISTINCT dbid, instance_number, snap_id, stat_group, stat_name
    FROM counters
    WHERE stat_group IN ('time_model', 'sysstat')
), present AS (
    SELECT *, false AS is_snapshot FROM expected
    UNION ALL BY NAME
    SELECT DISTINCT dbid, instance_number, snap_id, true AS is_snapshot FROM db_snapshots
), holes AS (
    SELECT dbid, is_snapshot, snap_id - 1 AS high,
           lag(snap_id) OVER (PARTITION BY dbid, instance_number, stat_group, stat_name ORDER BY snap_id) + 1 AS low
    FROM present
    QUALIFY low <= high
    UNION
    SELECT dbid, true, snap_id, snap_id FROM expected ANTI JOIN db_snapshots USING (dbid, instance_number, snap_id)
), starts AS (
    SELECT DISTINCT dbid, low
    FROM holes hole
    WHERE NOT EXISTS (FROM holes WHERE dbid = hole.dbid AND low < hole.low AND high + 1 >= hole.low)
)
SELECT holes.dbid, starts.low AS low_snap, max(high) AS high_snap, bool_or(is_snapshot) AS lacks_snapshots,
       bool_or(NOT is_snapshot) AS lacks_counters
FROM holes ASOF JOIN starts ON holes.dbid = starts.dbid AND holes.low >= starts.low
GROUP BY ALL
