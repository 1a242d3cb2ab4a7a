WITH io AS (
    SELECT dbid, instance_number, snap_id, sum(rise) AS io_bytes
    FROM $rises
    WHERE stat_group = 'sysstat' AND stat_name IN ('physical read total bytes', 'physical write total bytes')
    GROUP BY ALL
    HAVING count(rise) = 2
), usage AS (
    SELECT dbid, instance_number, count(*) AS reading_count, avg(vcpu) * 1.1 AS mean_vcpu,
           quantile_cont(vcpu, 0.95) * 1.1 AS p95_vcpu, max(vcpu) * 1.1 AS peak_vcpu,
           max(io_bytes / (micros / 1e6)) AS peak_io_bytes_sec
    FROM $readings LEFT JOIN io USING (dbid, instance_number, snap_id)
    GROUP BY ALL
), sizes AS (
    SELECT dbid, instance_number,
           max(stat_value) FILTER (stat_group = 'pgastat' AND stat_name = 'maximum PGA allocated') AS max_pga_bytes,
           max(try_cast(text_value AS BIGINT)) FILTER (
               stat_group = 'parameter' AND stat_name = 'sga_max_size' AND regexp_full_match(text_value, '[0-9]{1,18}')
           ) AS max_sga_bytes
    FROM counters
    GROUP BY ALL
)
SELECT * FROM usage LEFT JOIN sizes USING (dbid, instance_number)
