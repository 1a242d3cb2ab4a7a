SELECT dbid, instance_number, snap_id, host_name, instance_name,
       max(try_cast(text_value AS BIGINT)) FILTER (stat_name IN ('sga_max_size', 'sga_target')) AS sga_bytes,
       max(try_cast(text_value AS BIGINT)) FILTER (stat_name IN ('pga_aggregate_limit', 'pga_aggregate_target'))
           AS pga_bytes
FROM $timed_counters
JOIN (SELECT dbid, instance_number, max(snap_id) AS snap_id FROM db_snapshots GROUP BY ALL)
    USING (dbid, instance_number, snap_id)
JOIN $runs USING (dbid, instance_number, startup_time)
WHERE stat_group = 'parameter' AND regexp_full_match(text_value, '[0-9]{1,18}')
GROUP BY ALL
HAVING sga_bytes IS NOT NULL AND pga_bytes IS NOT NULL
