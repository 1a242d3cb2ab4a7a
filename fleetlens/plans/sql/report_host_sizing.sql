WITH reports AS (
    SELECT * FROM $report_folder_to_csv
    WHERE parse_ok AND elapsed_min > 0
    QUALIFY row_number() OVER (PARTITION BY report_key ORDER BY file_path) = 1
), instances AS (
    SELECT host_name, dbid, instance_number, max(sga_mb + pga_mb) AS memory_mb FROM reports GROUP BY ALL
)
SELECT host_name, count(*) AS report_count, count(DISTINCT (dbid, instance_number)) AS instance_count,
       max(cpus) AS cpus, max(db_time_min / elapsed_min) AS peak_active_sessions,
       max((read_bytes::DOUBLE + write_bytes) / (elapsed_min * 60)) AS peak_io_bytes_sec,
       (SELECT sum(memory_mb) FROM instances WHERE instances.host_name = reports.host_name) AS memory_mb
FROM reports
GROUP BY host_name
