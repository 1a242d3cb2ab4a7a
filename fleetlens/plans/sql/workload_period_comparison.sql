WITH amounts AS (
    SELECT *, if(stat_group = 'event', time_waited_micro, stat_value) AS amount
    FROM $timed_counters JOIN $half_days ON begin_time >= start AND begin_time < stop
    WHERE error_count < 1 AND stat_group IN ('time_model', 'sysstat', 'event')
), by_snapshot AS (
    SELECT side, dbid, stat_group, stat_name, snap_id, sum(later.amount - earlier.amount) AS rise,
           max(later.micros) AS covered
    FROM amounts later
    JOIN (SELECT * REPLACE (snap_id + 1 AS snap_id) FROM amounts) earlier
        USING (side, dbid, instance_number, startup_time, stat_group, stat_name, snap_id)
    WHERE later.amount >= earlier.amount AND later.micros > 0
    GROUP BY ALL
), rates AS (
    SELECT side, dbid, stat_group, stat_name, count(*) AS snapshots,
           sum(rise)::DOUBLE / (sum(covered) / 1000000) AS rate, max(rise::DOUBLE / (covered / 1000000)) AS peak
    FROM by_snapshot
    GROUP BY ALL
)
SELECT dbid, stat_group, stat_name, coalesce(a.snapshots, 0) AS snapshots_before,
       coalesce(z.snapshots, 0) AS snapshots_after, a.rate AS rate_before, z.rate AS rate_after,
       a.peak AS peak_before, z.peak AS peak_after, z.rate / nullif(a.rate, 0) AS factor,
       CASE WHEN a.rate IS NULL OR z.rate IS NULL THEN 'unknown'
            WHEN z.rate > a.rate AND z.rate >= a.rate * 1.5 THEN 'rose'
            WHEN a.rate > z.rate AND a.rate >= z.rate * 1.5 THEN 'fell' ELSE 'steady' END AS trend
FROM (FROM rates WHERE side = 'before') a
FULL JOIN (FROM rates WHERE side = 'after') z USING (dbid, stat_group, stat_name)
