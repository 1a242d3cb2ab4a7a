WITH spans AS (
    SELECT dbid, instance_number, startup_time,
           date_diff('second', min(begin_interval_time), max(end_interval_time)) AS secs
    FROM db_snapshots
    WHERE error_count = 0 AND snap_status = 0
    GROUP BY ALL
)
SELECT host_name, instance_name, max(secs) AS longest_span_secs
FROM spans JOIN db_instances USING (dbid, instance_number, startup_time)
GROUP BY ALL
