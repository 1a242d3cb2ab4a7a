-- The distinct counters that have a snapshot, with its columns.
SELECT *
FROM (SELECT DISTINCT * FROM counters) JOIN $snapshots USING (dbid, instance_number, snap_id)
