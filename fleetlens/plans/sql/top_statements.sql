WITH totals AS (
    SELECT dbid, sql_id, coalesce(sum(elapsed_time_delta), 0)::BIGINT AS elapsed_micro,
           coalesce(sum(cpu_time_delta), 0)::BIGINT AS cpu_micro,
           coalesce(sum(executions_delta), 0)::BIGINT AS executions, count(DISTINCT plan_hash_value) AS plan_count
    FROM (SELECT DISTINCT * FROM sql_stats)
    GROUP BY ALL
)
SELECT dbid, row_number() OVER (PARTITION BY dbid ORDER BY elapsed_micro DESC, sql_id)::INTEGER AS rank_no,
       sql_id, elapsed_micro, cpu_micro, executions, plan_count,
       elapsed_micro / nullif(sum(elapsed_micro) OVER (PARTITION BY dbid), 0) AS elapsed_share
FROM totals
QUALIFY rank_no <= 10
