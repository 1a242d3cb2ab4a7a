WITH records AS (
    SELECT file_path, line_no, max(field) FILTER (column_name = 'type') AS op_type,
           max(number) FILTER (column_name = 'op_s') * max(number) FILTER (column_name = 'kB_op') AS throughput,
           max(number) FILTER (column_name = 'kB_s') AS kb_s, max(number) FILTER (column_name = 'avg_exe_ms') AS latency
    FROM (
        SELECT *, if(regexp_full_match(field, '-?[0-9]*\.?[0-9]+'), try_cast(field AS DOUBLE), NULL) AS number
        FROM $export_fields WHERE starts_with(name, 'nfsiostats_')
    )
    GROUP BY file_path, line_no
), samples AS (
    SELECT *, row_number() OVER (PARTITION BY file_path, op_type ORDER BY line_no) AS sample_no
    FROM records WHERE op_type IN ('read', 'write')
), measures AS (
    SELECT file_path, op_type || '_latency' AS metric, latency AS measure FROM samples
    UNION ALL SELECT file_path, 'read_kb_s', kb_s FROM samples WHERE op_type = 'read'
    UNION ALL SELECT file_path, 'total_kb_s', r.throughput + w.throughput
    FROM samples r JOIN samples w USING (file_path, sample_no) WHERE r.op_type = 'read' AND w.op_type = 'write'
)
SELECT file_path, metric, count(measure) AS value_count, count(*) - count(measure) AS missing_count,
       min(measure) AS min_value, quantile_cont(measure, 0.25) AS q1, quantile_cont(measure, 0.5) AS q2,
       quantile_cont(measure, 0.75) AS q3, avg(measure) AS mean_value, max(measure) AS max_value
FROM measures
GROUP BY ALL
