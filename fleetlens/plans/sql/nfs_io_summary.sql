WITH measures AS (
    SELECT file_path, op_type || '_latency' AS metric, latency AS measure FROM $nfs_samples
    UNION ALL SELECT file_path, 'read_kb_s', kb_s FROM $nfs_samples WHERE op_type = 'read'
    UNION ALL SELECT file_path, 'total_kb_s', total_kb_s FROM $nfs_total_throughput
)
SELECT file_path, metric, count(measure) AS value_count, count(*) - count(measure) AS missing_count,
       min(measure) AS min_value, quantile_cont(measure, 0.25) AS q1, quantile_cont(measure, 0.5) AS q2,
       quantile_cont(measure, 0.75) AS q3, avg(measure) AS mean_value, max(measure) AS max_value
FROM measures
GROUP BY ALL
