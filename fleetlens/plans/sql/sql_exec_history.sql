SELECT dbid, instance_number, snap_id, sql_id, plan_hash_value, optimizer_cost, begin_time, end_time, executions,
       disk_reads_delta AS disk_reads, sorts_delta AS sorts, rows_processed_delta AS rows_processed,
       cpu_time_delta AS cpu_time,
       round((2 * elapsed_time_delta::HUGEINT // (1000000 * at_least_one)) / 2)::BIGINT AS secs_per_exec
FROM $timed_statements
WHERE executions > 0
