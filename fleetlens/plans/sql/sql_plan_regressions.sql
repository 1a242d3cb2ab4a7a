WITH plans AS (
    SELECT dbid, sql_id, plan_hash_value, sum(elapsed_time_delta) / sum(executions_delta) / 1e6 AS secs,
           min(snap_id) AS first_seen, max(snap_id) AS last_seen
    FROM (SELECT DISTINCT * FROM sql_stats)
    WHERE executions_delta > 0 AND elapsed_time_delta > 0
    GROUP BY ALL
)
SELECT dbid, sql_id,
       first(plan_hash_value ORDER BY last_seen DESC, plan_hash_value) AS current_plan,
       first(plan_hash_value ORDER BY secs, plan_hash_value) AS best_plan,
       first(secs ORDER BY last_seen DESC, plan_hash_value) AS current_secs,
       min(secs) AS best_secs, current_secs / best_secs AS slowdown,
       first(first_seen ORDER BY last_seen DESC, plan_hash_value) AS first_snap
FROM plans
GROUP BY dbid, sql_id
HAVING current_secs >= 2 * best_secs
