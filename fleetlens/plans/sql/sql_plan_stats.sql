SELECT dbid, instance_number, snap_id, sql_id, plan_hash_value, sql_profile, begin_time, end_time, executions,
       round((200 * rows_processed_delta::HUGEINT // at_least_one) / 2) / 100 AS rows_per_exec,
       round((2000000 * disk_reads_delta::HUGEINT // padded_ten_thousandths) / 2) / 100 AS disk_reads_per_exec,
       round((2000000 * buffer_gets_delta::HUGEINT // padded_ten_thousandths) / 2) / 100 AS buffer_gets_per_exec,
       round((200 * cpu_time_delta::HUGEINT // (1000000 * at_least_one)) / 2) / 100 AS cpu_secs_per_exec,
       round((200 * elapsed_time_delta::HUGEINT // (1000000 * at_least_one)) / 2) / 100 AS elapsed_secs_per_exec
FROM $timed_statements
