SELECT table_name, dbid, count(*) AS rows_before,
       count(*) FILTER (end_time < TIMESTAMP '2024-01-31' - INTERVAL 43200 MINUTE) AS rows_removed,
       rows_before - rows_removed AS rows_after
FROM $repository_rows LEFT JOIN $snapshots USING (dbid, instance_number, snap_id)
GROUP BY table_name, dbid
