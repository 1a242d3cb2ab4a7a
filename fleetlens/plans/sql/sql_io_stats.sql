SELECT dbid, instance_number, snap_id, sql_id, plan_hash_value, optimizer_cost, begin_time, end_time, executions,
       round((200 * physical_read_bytes_delta::HUGEINT // (1048576 * at_least_one)) / 2) / 100 AS read_mib_per_exec,
       round((2000000 * fetches_delta::HUGEINT // padded_ten_thousandths) / 2) / 100 AS fetches_per_exec,
       round((2000000 * cell_uncompressed_bytes_delta::HUGEINT // padded_ten_thousandths) / 2) / 100
           AS cell_bytes_per_exec,
       round((200 * cpu_time_delta::HUGEINT // (1000000 * at_least_one)) / 2) / 100 AS cpu_secs_per_exec,
       round((200 * elapsed_time_delta::HUGEINT // (1000000 * at_least_one)) / 2) / 100 AS elapsed_secs_per_exec
FROM $timed_statements
