-- The NFS samples, numbered within their recording and type.
SELECT file_path, texts[1] AS op_type, numbers[2] * numbers[4] AS throughput, numbers[3] AS kb_s,
       numbers[5] AS latency, row_number() OVER (PARTITION BY file_path, texts[1] ORDER BY line_no) AS sample_no
FROM $comma_records
WHERE starts_with(name, 'nfsiostats_') AND len(texts) = 5 AND texts[1] IN ('read', 'write')
