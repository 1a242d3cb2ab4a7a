-- The eight I/O rates: per file type over one day, and per function over 30 days.
WITH deltas AS (
    SELECT dbid, instance_number, snap_id, io_kind, io_name, startup_time, end_time, nullif(micros, 0) AS micros,
           1000000 * (COLUMNS('^(small|large)_.*') - lag(COLUMNS('^(small|large)_.*')) OVER run)::HUGEINT AS "\0"
    FROM (SELECT DISTINCT * FROM io_counters) JOIN $snapshots USING (dbid, instance_number, snap_id)
    WHERE begin_time > TIMESTAMP '2024-01-31' - to_days(if(io_kind = 'filetype', 1, 30))
    WINDOW run AS (PARTITION BY dbid, instance_number, startup_time, io_kind, io_name ORDER BY snap_id)
)
SELECT io_kind, dbid, instance_number, snap_id, io_name, host_name, instance_name, end_time,
       round((2 * 1048576 * COLUMNS('(.*)_megabytes') // micros) / 2)::BIGINT AS "\1_bytes_sec",
       round((200 * COLUMNS('(.*)_reqs') // micros) / 2) / 100 AS "\1_reqs_sec"
FROM deltas JOIN $runs USING (dbid, instance_number, startup_time)
WHERE COLUMNS('^(small|large)_.*') IS NOT NULL
